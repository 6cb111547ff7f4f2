-- Distinct role-alias labels held by two or more cleaned employees.
WITH s AS (
    SELECT id_funcionario, trim(COALESCE(nome, ''), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS st FROM (
        SELECT *, row_number() OVER (PARTITION BY id_funcionario ORDER BY nome ASC NULLS FIRST) AS k FROM funcionarios
    ) WHERE k = 1
), t AS (
    SELECT *, regexp_split_to_array(st, '[' || (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) || ']+') AS toks FROM s
), l AS (
    SELECT CASE WHEN st = '' THEN st ELSE CASE WHEN list_filter(CASE WHEN len(toks) = 2 THEN [toks[2]] WHEN len(toks) >= 3 THEN toks[2:len(toks) - 1] ELSE [] END,
                                lambda x: length(x) > 2)[1] IS NOT NULL
                 THEN 'VENDEDOR ' || list_filter(CASE WHEN len(toks) = 2 THEN [toks[2]] WHEN len(toks) >= 3 THEN toks[2:len(toks) - 1] ELSE [] END,
                                                 lambda x: length(x) > 2)[1]
                 ELSE 'VENDEDOR_' || lpad(CAST(((('0x' || md5(st))::UHUGEINT) % 10000) AS VARCHAR), 4, '0') END END AS rotulo FROM t
)
SELECT count(*) AS colisoes FROM (SELECT rotulo FROM l GROUP BY rotulo HAVING count(*) > 1)
