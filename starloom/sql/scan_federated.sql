-- Orders per sale year with their line counts.
WITH lines AS (SELECT pedido, count(*) AS linhas FROM pedido_itens GROUP BY pedido)
SELECT CAST(year(p.data_venda) AS INTEGER) AS ano, count(*) AS pedidos, CAST(COALESCE(sum(l.linhas), 0) AS BIGINT) AS linhas
FROM pedidos p LEFT JOIN lines l ON l.pedido = p.pedido
GROUP BY 1
