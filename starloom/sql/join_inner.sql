-- Lines with a matching order and SKU, all years.
SELECT i.pedido, i.item, i.sku, i.qtd, i.preco, p.cliente, p.vendedor, p.data_venda, p.desconto, s.grupo
FROM pedido_itens i
JOIN pedidos p ON p.pedido = i.pedido
JOIN skus s ON s.sku = i.sku
