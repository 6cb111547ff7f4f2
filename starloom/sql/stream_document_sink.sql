-- Document-topic messages whose value is a JSON object, repeats kept.
WITH m AS (
    SELECT "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS document
    FROM mensagens WHERE topic = 'produto-mongodb-topic'
)
SELECT "partition", "offset", key, document FROM m
WHERE document IS NOT NULL AND json_valid(document) AND json_type(CASE WHEN json_valid(document) THEN document END) = 'OBJECT'
