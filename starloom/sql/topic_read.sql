-- Every message of the feed topic with key and value as text.
SELECT "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS value, "timestamp"
FROM mensagens WHERE topic = 'dim_produto_topic'
