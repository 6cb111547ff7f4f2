-- Feed messages decoded into typed columns; values that do not fit have all four null and corrupt set.
WITH m AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS raw
    FROM mensagens WHERE topic = 'dim_produto_topic'
), j AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v,
              CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS kv
    FROM m
), t AS (
    SELECT *,
        json_type(v, '$.codigo') AS cod_kind,
        json_type(v, '$.descricao') AS d_kind,
        json_type(v, '$.unidade') AS u_kind,
        json_type(v, '$.custo') AS c_kind,
        TRY_CAST(v ->> '$.custo' AS DECIMAL(10,4)) AS custo_num
    FROM j
), f AS (
    SELECT *,
        raw IS NOT NULL AND NOT (
            json_type(v) IS NOT DISTINCT FROM 'OBJECT'
            AND (cod_kind IS NULL OR cod_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
            AND (d_kind IS NULL OR d_kind IN ('NULL', 'VARCHAR'))
            AND (u_kind IS NULL OR u_kind IN ('NULL', 'VARCHAR'))
            AND (c_kind IS NULL OR c_kind = 'NULL' OR (c_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND custo_num IS NOT NULL))
        ) AS bad
    FROM t
)
SELECT "partition", "offset",
       CASE WHEN json_type(kv) = 'OBJECT' AND json_type(kv, '$.codigo') IN ('UBIGINT', 'BIGINT')
            THEN CAST(kv ->> '$.codigo' AS BIGINT) END AS key_codigo,
       CASE WHEN NOT bad AND cod_kind IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.codigo' AS BIGINT) END AS codigo,
       CASE WHEN NOT bad THEN v ->> '$.descricao' END AS descricao,
       CASE WHEN NOT bad THEN v ->> '$.unidade' END AS unidade,
       CASE WHEN NOT bad THEN custo_num END AS custo,
       CASE WHEN bad THEN raw END AS corrupt
FROM f
