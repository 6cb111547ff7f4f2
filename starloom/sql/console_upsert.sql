-- Console product lines 'key:json', validated; the accepted line with the greatest offset wins per id.
WITH m AS (
    SELECT "partition", "offset", try(decode(value)) AS line FROM mensagens WHERE topic = 'console_input'
), s AS (
    SELECT *, CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS k,
              CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) END AS v
    FROM m
), j AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM s
), t AS (
    SELECT *,
        json_type(jv) AS kind,
        json_type(jv, '$.id') AS id_kind,
        json_type(jv, '$.descricao') AS d_kind,
        json_type(jv, '$.unidade') AS u_kind,
        json_type(jv, '$.custo') AS c_kind,
        TRY_CAST(jv ->> '$.custo' AS DECIMAL(10,4)) AS custo_num
    FROM j
), ok AS (
    SELECT *,
        COALESCE(CASE WHEN id_kind IN ('UBIGINT', 'BIGINT') THEN CAST(jv ->> '$.id' AS BIGINT) END,
                 CASE WHEN id_kind IS NULL OR id_kind = 'NULL' THEN
                      CASE WHEN regexp_full_match(k, '[+-]?\d+') THEN CAST(k AS BIGINT) END END) AS id
    FROM t
    WHERE kind = 'OBJECT'
      AND (id_kind IS NULL OR id_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
      AND (d_kind IS NULL OR d_kind IN ('NULL', 'VARCHAR'))
      AND (u_kind IS NULL OR u_kind IN ('NULL', 'VARCHAR'))
      AND (c_kind IS NULL OR c_kind = 'NULL' OR (c_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND custo_num IS NOT NULL))
)
SELECT id, descricao, unidade, custo FROM (
    SELECT id,
           COALESCE(jv ->> '$.descricao', '') AS descricao,
           COALESCE(jv ->> '$.unidade', '') AS unidade,
           COALESCE(custo_num, CAST(0 AS DECIMAL(10,4))) AS custo,
           row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) AS n
    FROM ok WHERE id IS NOT NULL
) WHERE n = 1
