-- Sunday-first week of the year, 0 to 53.
SELECT pedido,
       CAST(floor((dayofyear(data_venda) + 7 - (dayofweek(data_venda) + 1)) / 7) AS SMALLINT) AS semana_ano
FROM pedidos WHERE data_venda IS NOT NULL
