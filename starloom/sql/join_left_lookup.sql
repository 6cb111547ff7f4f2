-- Colour and unit descriptions of each SKU, raw.
SELECT s.sku, c.descricao_fiscal AS cor_descricao, u.sigla
FROM skus s
LEFT JOIN cores c ON c.cor = s.cor
LEFT JOIN unidades u ON u.unidade = s.unidade
