-- Discount shared over every joined line (all years) in exact scaled integers; nulls kept.
WITH j AS (
    SELECT i.pedido, i.item, i.sku,
           CAST(i.qtd * 10000 AS HUGEINT) * CAST(i.preco * 10000 AS HUGEINT) AS g,
           CAST(p.desconto * 100 AS HUGEINT) AS c
    FROM pedido_itens i
    JOIN pedidos p ON p.pedido = i.pedido
    JOIN skus s ON s.sku = i.sku
), t AS (
    SELECT *, SUM(g) OVER (PARTITION BY pedido) AS tot FROM j
)
SELECT pedido, item, sku,
    CAST(CAST(CASE WHEN tot = 0 THEN 0
         ELSE sign(g * c) * sign(tot) * ((2 * abs(g * c) + abs(tot)) // (2 * abs(tot))) END AS DECIMAL(20,0)) * 0.01
         AS DECIMAL(18,2)) AS valor_desconto,
    CAST(CAST(CASE WHEN tot = 0 THEN sign(g) * ((2 * abs(g) + 1000000) // 2000000)
         ELSE sign(g * tot - g * c * 1000000) * sign(tot)
              * ((2 * abs(g * tot - g * c * 1000000) + abs(tot) * 1000000) // (2 * abs(tot) * 1000000)) END
         AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS valor_liquido
FROM t
