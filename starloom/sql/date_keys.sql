-- Day key yyyyMMdd and month key yyyyMM of each dated order.
SELECT pedido,
       CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS BIGINT) AS tempo_id,
       CAST(year(data_venda) * 100 + month(data_venda) AS INTEGER) AS ano_mes
FROM pedidos WHERE data_venda IS NOT NULL
