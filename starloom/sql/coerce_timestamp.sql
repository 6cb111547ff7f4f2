-- Sale times truncated to whole seconds.
SELECT pedido, date_trunc('second', data_venda) AS data_venda FROM pedidos
