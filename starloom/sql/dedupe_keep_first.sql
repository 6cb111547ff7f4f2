-- One employee row per id: the smallest raw name, nulls first.
SELECT id_funcionario, nome FROM (
    SELECT id_funcionario, nome,
           row_number() OVER (PARTITION BY id_funcionario ORDER BY nome ASC NULLS FIRST) AS n
    FROM funcionarios
) WHERE n = 1
