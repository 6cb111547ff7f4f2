-- Null count per order-line column, columns with nulls only.
SELECT coluna, nulos FROM (
    SELECT 'pedido' AS coluna, count(*) FILTER (WHERE pedido IS NULL) AS nulos FROM pedido_itens
    UNION ALL SELECT 'item', count(*) FILTER (WHERE item IS NULL) FROM pedido_itens
    UNION ALL SELECT 'sku', count(*) FILTER (WHERE sku IS NULL) FROM pedido_itens
    UNION ALL SELECT 'qtd', count(*) FILTER (WHERE qtd IS NULL) FROM pedido_itens
    UNION ALL SELECT 'preco', count(*) FILTER (WHERE preco IS NULL) FROM pedido_itens
    UNION ALL SELECT 'frete', count(*) FILTER (WHERE frete IS NULL) FROM pedido_itens
) WHERE nulos > 0
