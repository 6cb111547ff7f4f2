-- Feed messages whose value is a JSON object with an integer codigo (the rows that get default stamps).
WITH m AS (
    SELECT "partition", "offset", try(decode(value)) AS raw FROM mensagens WHERE topic = 'dim_produto_topic'
), j AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v FROM m
)
SELECT "partition", "offset", CAST(v ->> '$.codigo' AS BIGINT) AS codigo
FROM j
WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.codigo') IN ('UBIGINT', 'BIGINT')
