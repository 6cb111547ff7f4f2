-- Exact line gross and its order's gross total over the joined lines.
SELECT i.pedido, i.item, i.sku,
       CAST(i.qtd * i.preco AS DECIMAL(21,8)) AS gross,
       CAST(SUM(i.qtd * i.preco) OVER (PARTITION BY i.pedido) AS DECIMAL(31,8)) AS order_total
FROM pedido_itens i
JOIN pedidos p ON p.pedido = i.pedido
JOIN skus s ON s.sku = i.sku
