-- Load times of connector-form product messages parsed from several layouts (zone-less ones in Sao Paulo time).
WITH m AS (
    SELECT "partition", "offset", try(decode(value)) AS raw_value FROM mensagens WHERE topic = 'dim_produto'
), j AS (
    SELECT *, CASE WHEN raw_value IS NOT NULL AND json_valid(raw_value) THEN raw_value END AS v FROM m
), t AS (
    SELECT "partition", "offset", v ->> '$.data_carga' AS raw, json_type(v, '$.data_carga') AS kind
    FROM j WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.data_carga') IS NOT NULL
)
SELECT "partition", "offset", raw,
    CASE
        WHEN kind IN ('UBIGINT', 'BIGINT') OR (kind = 'VARCHAR' AND regexp_full_match(raw, '\d+'))
            THEN to_timestamp(CAST(raw AS BIGINT))
        WHEN kind = 'VARCHAR' AND regexp_full_match(raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)')
            THEN TRY_CAST(raw AS TIMESTAMPTZ)
        WHEN kind = 'VARCHAR' AND (regexp_full_match(raw, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?')
                                   OR regexp_full_match(raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                                   OR regexp_full_match(raw, '\d{4}-\d{2}-\d{2}'))
            THEN timezone('America/Sao_Paulo', TRY_CAST(raw AS TIMESTAMP))
        WHEN kind = 'VARCHAR' AND regexp_full_match(raw, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
            THEN timezone('America/Sao_Paulo', try_strptime(raw, '%d/%m/%Y %H:%M:%S'))
        WHEN kind = 'VARCHAR' AND regexp_full_match(raw, '\d{2}/\d{2}/\d{4}')
            THEN timezone('America/Sao_Paulo', try_strptime(raw, '%d/%m/%Y'))
    END AS data_carga
FROM t
