-- Calendar days over the whole years that hold sales, with Portuguese names and Sunday-first weekdays.
WITH span AS (
    SELECT make_date(year(min(data_venda)), 1, 1) AS lo, make_date(year(max(data_venda)), 12, 31) AS hi
    FROM pedidos WHERE data_venda IS NOT NULL
), d AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS data FROM span
)
SELECT CAST(year(data) * 10000 + month(data) * 100 + day(data) AS BIGINT) AS tempo_id,
       data,
       CAST(year(data) AS INTEGER) AS ano,
       CAST(CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS SMALLINT) AS semestre,
       CAST(quarter(data) AS SMALLINT) AS trimestre,
       CAST(month(data) AS SMALLINT) AS mes,
       (['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
         'Novembro', 'Dezembro'])[month(data)] AS mes_nome,
       substr((['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
         'Novembro', 'Dezembro'])[month(data)], 1, 3) AS mes_abrev,
       CAST(day(data) AS SMALLINT) AS dia,
       CAST(dayofweek(data) + 1 AS SMALLINT) AS dia_semana,
       (['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
         'Sábado'])[dayofweek(data) + 1] AS dia_semana_nome,
       CAST(floor((dayofyear(data) + 7 - (dayofweek(data) + 1)) / 7) AS SMALLINT) AS semana_ano,
       CAST(CASE WHEN dayofweek(data) + 1 IN (1, 7) THEN 1 ELSE 0 END AS SMALLINT) AS eh_final_semana
FROM d
