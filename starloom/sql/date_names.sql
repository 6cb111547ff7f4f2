-- Portuguese month name, abbreviation and weekday name of each dated order.
SELECT pedido,
       (['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
         'Novembro', 'Dezembro'])[month(data_venda)] AS mes_nome,
       substr((['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
         'Novembro', 'Dezembro'])[month(data_venda)], 1, 3) AS mes_abrev,
       (['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
         'Sábado'])[dayofweek(data_venda) + 1] AS dia_semana_nome
FROM pedidos WHERE data_venda IS NOT NULL
