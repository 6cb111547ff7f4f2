-- Orders dated in 2025.
SELECT * FROM pedidos
WHERE data_venda >= TIMESTAMP '2025-01-01 00:00:00' AND data_venda < TIMESTAMP '2026-01-01 00:00:00'
