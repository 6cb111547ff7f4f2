-- Supplier columns under the warehouse names.
SELECT fornecedor AS id_fornecedor, cpfcnpj AS cpf_cnpj, razaosocial AS razao_social,
       nomefantasia AS nome_fantasia, fone1
FROM fornecedores
