"""Column expressions: text, numbers, dates, pseudonyms and message codecs."""
