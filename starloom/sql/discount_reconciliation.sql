-- Orders of 2025 whose rounded line discounts do not add back to the order discount.
WITH fact AS (
    WITH j AS (
        SELECT i.pedido, i.item, i.sku, i.qtd, i.preco, p.cliente, p.vendedor, p.data_venda, p.desconto, s.grupo,
               CAST(i.qtd * 10000 AS HUGEINT) * CAST(i.preco * 10000 AS HUGEINT) AS g,
               CAST(p.desconto * 100 AS HUGEINT) AS c
        FROM pedido_itens i
        JOIN pedidos p ON p.pedido = i.pedido
        JOIN skus s ON s.sku = i.sku
        WHERE p.data_venda >= TIMESTAMP '2025-01-01 00:00:00' AND p.data_venda < TIMESTAMP '2026-01-01 00:00:00'
    ), t AS (
        SELECT *, SUM(g) OVER (PARTITION BY pedido) AS tot FROM j
    ), r AS (
        SELECT *,
            CASE WHEN tot = 0 THEN 0
                 ELSE sign(g * c) * sign(tot) * ((2 * abs(g * c) + abs(tot)) // (2 * abs(tot))) END AS disc_cents,
            CASE WHEN tot = 0 THEN sign(g) * ((2 * abs(g) + 1000000) // 2000000)
                 ELSE sign(g * tot - g * c * 1000000) * sign(tot)
                      * ((2 * abs(g * tot - g * c * 1000000) + abs(tot) * 1000000) // (2 * abs(tot) * 1000000)) END AS net_cents
        FROM t
    )
    SELECT pedido AS id_venda,
           item AS numero_item,
           cliente AS fk_id_cliente,
           vendedor AS fk_id_vendedor,
           sku AS fk_id_produto,
           grupo AS fk_id_produto_grupo,
           CAST(year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS BIGINT) AS fk_tempo_id,
           CAST(COALESCE(qtd, 0) AS DECIMAL(10,4)) AS quantidade_vendida,
           CAST(COALESCE(preco, 0) AS DECIMAL(10,4)) AS valor_unitario,
           CAST(COALESCE(CAST(disc_cents AS DECIMAL(20,0)) * 0.01, 0) AS DECIMAL(10,4)) AS valor_desconto,
           CAST(COALESCE(CAST(net_cents AS DECIMAL(20,0)) * 0.01, 0) AS DECIMAL(10,4)) AS valor_liquido,
           date_trunc('second', data_venda) AS data_venda
    FROM r
), sums AS (
    SELECT id_venda, CAST(sum(valor_desconto) AS DECIMAL(20,4)) AS soma FROM fact GROUP BY id_venda
)
SELECT s.id_venda, COALESCE(p.desconto, CAST(0 AS DECIMAL(10,2))) AS desconto, s.soma,
       CAST(COALESCE(p.desconto, 0) - s.soma AS DECIMAL(21,4)) AS diferenca
FROM sums s JOIN pedidos p ON p.pedido = s.id_venda
WHERE COALESCE(p.desconto, 0) - s.soma <> 0
