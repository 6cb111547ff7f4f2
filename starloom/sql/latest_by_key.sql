-- Latest user row per username and Sao Paulo load month.
SELECT username, mes, password, email, data_carga FROM (
    SELECT *, CAST(strftime(timezone('America/Sao_Paulo', data_carga), '%Y%m') AS INTEGER) AS mes,
           row_number() OVER (PARTITION BY username, CAST(strftime(timezone('America/Sao_Paulo', data_carga), '%Y%m') AS INTEGER)
               ORDER BY data_carga DESC NULLS LAST, password DESC NULLS LAST, email DESC NULLS LAST) AS n
    FROM usuarios) WHERE n = 1
