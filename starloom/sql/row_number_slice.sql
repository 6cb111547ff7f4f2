-- Groups numbered by key; the first 50,000.
SELECT n, grupo, nome FROM (
    SELECT row_number() OVER (ORDER BY grupo) AS n, grupo, nome FROM grupos
) WHERE n > 0 AND n <= 50000
