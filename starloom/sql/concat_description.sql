-- SKU description from product, colour and size, gaps kept.
SELECT s.sku,
       p.descricao_fiscal || ' ' || COALESCE(c.descricao_fiscal, '') || ' ' || COALESCE(s.tamanho, '') AS descricao
FROM skus s
JOIN produtos p ON p.produto = s.produto
LEFT JOIN cores c ON c.cor = s.cor
