-- Current feed products (without load times): per codigo the accepted message with the greatest offset,
-- or (timestamp, partition, offset) when its messages span partitions.
WITH m AS (
    SELECT "partition", "offset", "timestamp", try(decode(key)) AS k, try(decode(value)) AS raw
    FROM mensagens WHERE topic = 'dim_produto_topic'
), j AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v,
              CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS kv
    FROM m
), t AS (
    SELECT *,
        json_type(v) AS kind,
        json_type(v, '$.codigo') AS cod_kind,
        json_type(v, '$.descricao') AS d_kind,
        json_type(v, '$.unidade') AS u_kind,
        json_type(v, '$.custo') AS c_kind,
        TRY_CAST(v ->> '$.custo' AS DECIMAL(10,4)) AS custo_num,
        COALESCE(CASE WHEN json_type(v, '$.codigo') IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.codigo' AS BIGINT) END,
                 CASE WHEN json_type(kv) = 'OBJECT' AND json_type(kv, '$.codigo') IN ('UBIGINT', 'BIGINT')
                      THEN CAST(kv ->> '$.codigo' AS BIGINT) END) AS codigo
    FROM j
), ok AS (
    SELECT * FROM t
    WHERE kind = 'OBJECT'
      AND (cod_kind IS NULL OR cod_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
      AND (d_kind IS NULL OR d_kind IN ('NULL', 'VARCHAR'))
      AND (u_kind IS NULL OR u_kind IN ('NULL', 'VARCHAR'))
      AND (c_kind IS NULL OR c_kind = 'NULL' OR (c_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND custo_num IS NOT NULL))
      AND codigo IS NOT NULL
), spread AS (
    SELECT codigo, min("partition") = max("partition") AS one FROM ok GROUP BY codigo
)
SELECT codigo, descricao, unidade, custo FROM (
    SELECT ok.codigo,
           COALESCE(v ->> '$.descricao', '') AS descricao,
           COALESCE(v ->> '$.unidade', '') AS unidade,
           COALESCE(custo_num, CAST(0 AS DECIMAL(10,4))) AS custo,
           row_number() OVER (PARTITION BY ok.codigo ORDER BY
               CASE WHEN s.one THEN NULL ELSE "timestamp" END DESC NULLS LAST,
               CASE WHEN s.one THEN NULL ELSE "partition" END DESC NULLS LAST,
               "offset" DESC) AS n
    FROM ok JOIN spread s ON s.codigo = ok.codigo
) WHERE n = 1
