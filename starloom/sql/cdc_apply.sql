-- Customer change events applied: per id the greatest position wins (then offset); a winning delete removes the id.
WITH m AS (
    SELECT "partition", "offset", try(decode(key)) AS k, try(decode(value)) AS raw
    FROM mensagens WHERE topic = 'cdc.dbo.cliente'
), j AS (
    SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v,
              CASE WHEN k IS NOT NULL AND json_valid(k) THEN k END AS kv
    FROM m
), t AS (
    SELECT *,
        json_type(v) AS kind,
        json_type(v, '$.op') AS op_kind,
        json_type(v, '$.position') AS pos_kind,
        json_type(v, '$.after') AS after_kind,
        COALESCE(CASE WHEN json_type(v, '$.after.id_cliente') IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.after.id_cliente' AS BIGINT) END,
                 CASE WHEN json_type(v, '$.before.id_cliente') IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.before.id_cliente' AS BIGINT) END,
                 CASE WHEN json_type(kv) = 'OBJECT' AND json_type(kv, '$.id_cliente') IN ('UBIGINT', 'BIGINT')
                      THEN CAST(kv ->> '$.id_cliente' AS BIGINT) END) AS id_cliente
    FROM j
), ok AS (
    SELECT *, v ->> '$.op' AS op, CAST(v ->> '$.position' AS BIGINT) AS position
    FROM t
    WHERE kind = 'OBJECT' AND op_kind = 'VARCHAR' AND v ->> '$.op' IN ('c', 'r', 'u', 'd')
      AND pos_kind IN ('UBIGINT', 'BIGINT') AND id_cliente IS NOT NULL
      AND (v ->> '$.op' = 'd' OR after_kind = 'OBJECT')
)
SELECT id_cliente, cpf_cnpj, nome_fantasia, razao_social FROM (
    SELECT id_cliente, op,
           v ->> '$.after.cpf_cnpj' AS cpf_cnpj,
           v ->> '$.after.nome_fantasia' AS nome_fantasia,
           v ->> '$.after.razao_social' AS razao_social,
           row_number() OVER (PARTITION BY id_cliente ORDER BY position DESC, "offset" DESC, "partition" DESC) AS n
    FROM ok
) WHERE n = 1 AND op <> 'd'
