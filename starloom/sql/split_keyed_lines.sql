-- Console lines split at the first ':' into key and value; lines without it keep a null key.
WITH m AS (SELECT "partition", "offset", try(decode(value)) AS line FROM mensagens WHERE topic = 'console_input')
SELECT "partition", "offset",
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE line END AS value
FROM m
