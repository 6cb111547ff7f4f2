-- Customer columns, every row unchanged.
SELECT id_cliente, cpf_cnpj, nome_fantasia, razao_social FROM cliente
