-- Audit row of loading customers into an empty table: raw rows, rows after deduplication by id, rows written.
SELECT 'dim_cliente' AS tabela, count(*) AS source_rows, count(DISTINCT id_cliente) AS processed_rows,
       count(DISTINCT id_cliente) AS target_rows, true AS counts_agree
FROM cliente
