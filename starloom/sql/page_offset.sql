-- The first page of 50,000 customer rows in (id, tax id, trade name, legal name) order.
SELECT posicao, id_cliente, cpf_cnpj, nome_fantasia, razao_social FROM (
    SELECT row_number() OVER (ORDER BY id_cliente, cpf_cnpj ASC NULLS FIRST, nome_fantasia ASC NULLS FIRST,
                                       razao_social ASC NULLS FIRST) AS posicao, *
    FROM cliente
) WHERE posicao > 0 AND posicao <= 50000
