-- Names masked token by token.
WITH s AS (
    SELECT id_funcionario, nome, trim(nome, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS st FROM funcionarios
), t AS (
    SELECT *, regexp_split_to_array(st, '[' || (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) || ']+') AS toks FROM s
)
SELECT id_funcionario, nome, CASE WHEN nome IS NULL OR st = '' THEN nome ELSE CASE WHEN len(toks) = 1 THEN
                CASE WHEN length(st) <= 2 THEN substr(st, 1, 1) || '*'
                     ELSE substr(st, 1, 1) || repeat('*', length(st) - 2) || substr(st, length(st), 1) END
            ELSE array_to_string(list_transform(toks, lambda x, i: CASE WHEN i > 1 AND i < len(toks) AND length(x) > 3 THEN x
                                                                    ELSE substr(x, 1, 1) || '***' END), ' ') END END AS pseudonimo FROM t
