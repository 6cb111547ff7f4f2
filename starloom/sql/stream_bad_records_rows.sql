-- Connector-form product messages that cannot be applied (null values are ignored, not rejected).
WITH m AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS raw
    FROM mensagens WHERE topic = 'dim_produto'
), j AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v FROM m
), t AS (
    SELECT *,
        json_type(v) AS kind,
        json_type(v, '$.id') AS id_kind,
        json_type(v, '$.descricao') AS d_kind,
        json_type(v, '$.unidade') AS u_kind,
        json_type(v, '$.custo') AS c_kind,
        TRY_CAST(v ->> '$.custo' AS DECIMAL(10,4)) AS custo_num,
        json_type(v, '$.data_carga') AS dc_kind,
        v ->> '$.data_carga' AS dc_raw
    FROM j
), p AS (
    SELECT *,
        COALESCE(CASE WHEN id_kind IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.id' AS BIGINT) END,
                 CASE WHEN regexp_full_match(k, '[+-]?\d+') THEN CAST(k AS BIGINT) END) AS id,
        CASE
            WHEN dc_kind IN ('UBIGINT', 'BIGINT') OR (dc_kind = 'VARCHAR' AND regexp_full_match(dc_raw, '\d+'))
                THEN to_timestamp(CAST(dc_raw AS BIGINT))
            WHEN dc_kind = 'VARCHAR' AND regexp_full_match(dc_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)')
                THEN TRY_CAST(dc_raw AS TIMESTAMPTZ)
            WHEN dc_kind = 'VARCHAR' AND (regexp_full_match(dc_raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                                       OR regexp_full_match(dc_raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                       OR regexp_full_match(dc_raw, '\d{4}-\d{2}-\d{2}'))
                THEN timezone('America/Sao_Paulo', TRY_CAST(dc_raw AS TIMESTAMP))
            WHEN dc_kind = 'VARCHAR' AND regexp_full_match(dc_raw, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                THEN timezone('America/Sao_Paulo', try_strptime(dc_raw, '%d/%m/%Y %H:%M:%S'))
            WHEN dc_kind = 'VARCHAR' AND regexp_full_match(dc_raw, '\d{2}/\d{2}/\d{4}')
                THEN timezone('America/Sao_Paulo', try_strptime(dc_raw, '%d/%m/%Y'))
        END AS given_time
    FROM t
), checked AS (
    SELECT *,
        raw IS NOT NULL AND NOT (
            kind IS NOT DISTINCT FROM 'OBJECT'
            AND (id_kind IS NULL OR id_kind IN ('NULL', 'UBIGINT', 'BIGINT'))
            AND id IS NOT NULL
            AND (d_kind IS NULL OR d_kind IN ('NULL', 'VARCHAR'))
            AND (u_kind IS NULL OR u_kind IN ('NULL', 'VARCHAR'))
            AND (c_kind IS NULL OR c_kind = 'NULL' OR (c_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND custo_num IS NOT NULL))
            AND (dc_kind IS NULL OR dc_kind = 'NULL' OR given_time IS NOT NULL)
        ) AS rejected
    FROM p
)
SELECT "partition", "offset", raw FROM checked WHERE rejected
