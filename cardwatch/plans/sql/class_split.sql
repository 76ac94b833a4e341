SELECT c.is_fraud, count(m.id) AS n_txn,
  coalesce(100.0 * count(m.id) / nullif((SELECT count(*) FROM master), 0), 0.0) AS pct_txn,
  CAST(coalesce(sum(m.amount), 0) AS DECIMAL(38,2)) AS amount
FROM (VALUES (false), (true)) c(is_fraud) LEFT JOIN master m ON m.is_fraud = c.is_fraud
GROUP BY c.is_fraud
