-- Latest user row per username: greatest load time, then greatest (password, email).
SELECT username, password, email, data_carga FROM (
    SELECT *, row_number() OVER (PARTITION BY username
        ORDER BY data_carga DESC NULLS LAST, password DESC NULLS LAST, email DESC NULLS LAST) AS n
    FROM usuarios) WHERE n = 1
