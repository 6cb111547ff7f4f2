-- Test-topic messages whose key is an integer, as (id, mensagem).
WITH m AS (SELECT try(decode(key)) AS k, try(decode(value)) AS mensagem FROM mensagens WHERE topic = 'kafka_test')
SELECT CAST(k AS BIGINT) AS id, mensagem FROM m WHERE regexp_full_match(k, '[+-]?\d+')
