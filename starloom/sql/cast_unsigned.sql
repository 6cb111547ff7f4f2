-- Order-line keys copied unchanged; every key is a non-negative integer and the line number fits 16 bits.
SELECT pedido, item FROM pedido_itens
