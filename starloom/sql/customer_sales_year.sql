-- Yearly orders, discount and net per customer with the cleaned legal name.
WITH fact AS (
    WITH j AS (
        SELECT i.pedido, i.item, i.sku, i.qtd, i.preco, p.cliente, p.vendedor, p.data_venda, p.desconto, s.grupo,
               CAST(i.qtd * 10000 AS HUGEINT) * CAST(i.preco * 10000 AS HUGEINT) AS g,
               CAST(p.desconto * 100 AS HUGEINT) AS c
        FROM pedido_itens i
        JOIN pedidos p ON p.pedido = i.pedido
        JOIN skus s ON s.sku = i.sku
        WHERE p.data_venda IS NOT NULL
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
), cust AS (
    SELECT id_cliente, trim(COALESCE(razao_social, ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS razao_social FROM (
        SELECT *, row_number() OVER (PARTITION BY id_cliente
            ORDER BY cpf_cnpj ASC NULLS FIRST, nome_fantasia ASC NULLS FIRST, razao_social ASC NULLS FIRST) AS n
        FROM cliente) WHERE n = 1
)
SELECT CAST(year(f.data_venda) AS INTEGER) AS ano, f.fk_id_cliente, c.razao_social,
       count(DISTINCT f.id_venda) AS pedidos,
       CAST(sum(f.valor_desconto) AS DECIMAL(20,4)) AS valor_desconto,
       CAST(sum(f.valor_liquido) AS DECIMAL(20,4)) AS valor_liquido
FROM fact f LEFT JOIN cust c ON c.id_cliente = f.fk_id_cliente
GROUP BY 1, 2, 3
