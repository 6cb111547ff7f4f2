-- Rows per source table.
SELECT 'pedidos' AS tabela, count(*) AS linhas FROM pedidos
UNION ALL SELECT 'pedido_itens', count(*) FROM pedido_itens
UNION ALL SELECT 'skus', count(*) FROM skus
UNION ALL SELECT 'produtos', count(*) FROM produtos
UNION ALL SELECT 'cores', count(*) FROM cores
UNION ALL SELECT 'unidades', count(*) FROM unidades
UNION ALL SELECT 'grupos', count(*) FROM grupos
UNION ALL SELECT 'cliente', count(*) FROM cliente
UNION ALL SELECT 'fornecedores', count(*) FROM fornecedores
UNION ALL SELECT 'funcionarios', count(*) FROM funcionarios
UNION ALL SELECT 'usuarios', count(*) FROM usuarios
UNION ALL SELECT 'mensagens', count(*) FROM mensagens
