-- Null measures of order lines as zero; keys unchanged.
SELECT pedido, item, sku,
       COALESCE(qtd, CAST(0 AS DECIMAL(10,4))) AS qtd,
       COALESCE(preco, CAST(0 AS DECIMAL(10,4))) AS preco,
       COALESCE(frete, CAST(0 AS DECIMAL(10,2))) AS frete
FROM pedido_itens
