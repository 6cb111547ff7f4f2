-- Cleaned employee names made unique by ' #n' in id order.
WITH e AS (
    SELECT id_funcionario, trim(COALESCE(nome, ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS rotulo FROM (
        SELECT *, row_number() OVER (PARTITION BY id_funcionario ORDER BY nome ASC NULLS FIRST) AS k FROM funcionarios
    ) WHERE k = 1
)
SELECT id_funcionario,
       CASE WHEN row_number() OVER (PARTITION BY rotulo ORDER BY id_funcionario) = 1 THEN rotulo
            ELSE rotulo || ' #' || CAST(row_number() OVER (PARTITION BY rotulo ORDER BY id_funcionario) AS VARCHAR) END AS rotulo
FROM e
