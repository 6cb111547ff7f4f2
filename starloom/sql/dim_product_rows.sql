-- Product dimension rows without the load time: description built then stripped, unit stripped, cost or 0.
SELECT s.sku AS id,
       trim(COALESCE(p.descricao_fiscal || ' ' || COALESCE(c.descricao_fiscal, '') || ' ' || COALESCE(s.tamanho, ''), ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS descricao,
       trim(COALESCE(u.sigla, ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS unidade,
       COALESCE(CASE WHEN regexp_full_match(s.custo, '\s*[+-]?\d+(\.\d*)?\s*')
                     THEN TRY_CAST(trim(s.custo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(10,4)) END,
                CAST(0 AS DECIMAL(10,4))) AS custo
FROM skus s
JOIN produtos p ON p.produto = s.produto
LEFT JOIN cores c ON c.cor = s.cor
LEFT JOIN unidades u ON u.unidade = s.unidade
