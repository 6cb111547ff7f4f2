-- Lines dropped by the inner joins, with the reason.
SELECT i.pedido, i.item, i.sku,
       CASE WHEN p.pedido IS NULL THEN 'pedido' ELSE 'sku' END AS motivo
FROM pedido_itens i
LEFT JOIN pedidos p ON p.pedido = i.pedido
LEFT JOIN skus s ON s.sku = i.sku
WHERE p.pedido IS NULL OR s.sku IS NULL
