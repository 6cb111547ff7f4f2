-- Cost text read as a plain decimal number; anything else gives null.
SELECT sku, custo AS texto,
       CASE WHEN regexp_full_match(custo, '\s*[+-]?\d+(\.\d*)?\s*')
            THEN TRY_CAST(trim(custo, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(10,4)) END AS custo
FROM skus
