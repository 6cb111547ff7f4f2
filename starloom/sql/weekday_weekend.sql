-- Sunday-first weekday number and weekend flag of each dated order.
SELECT pedido,
       CAST(dayofweek(data_venda) + 1 AS SMALLINT) AS dia_semana,
       CAST(CASE WHEN dayofweek(data_venda) + 1 IN (1, 7) THEN 1 ELSE 0 END AS SMALLINT) AS eh_final_semana
FROM pedidos WHERE data_venda IS NOT NULL
