-- The product query before cleaning.
SELECT s.sku,
       p.descricao_fiscal || ' ' || COALESCE(c.descricao_fiscal, '') || ' ' || COALESCE(s.tamanho, '') AS descricao,
       u.sigla AS unidade,
       s.custo
FROM skus s
JOIN produtos p ON p.produto = s.produto
LEFT JOIN cores c ON c.cor = s.cor
LEFT JOIN unidades u ON u.unidade = s.unidade
