-- Year, semester, quarter, month and day of each dated order.
SELECT pedido,
       CAST(year(data_venda) AS INTEGER) AS ano,
       CAST(CASE WHEN month(data_venda) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre,
       CAST(quarter(data_venda) AS SMALLINT) AS trimestre,
       CAST(month(data_venda) AS SMALLINT) AS mes,
       CAST(day(data_venda) AS SMALLINT) AS dia
FROM pedidos WHERE data_venda IS NOT NULL
