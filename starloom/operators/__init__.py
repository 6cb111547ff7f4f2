"""DataFrame operators: cleaning, allocation, keyed merges, ordering and labels."""
