SELECT count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  coalesce(100.0 * count_if(is_fraud) / nullif(count(*), 0), 0.0) AS fraud_rate_pct,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
  coalesce(CAST(avg(amount) FILTER (WHERE is_fraud) AS DOUBLE), 0.0) AS avg_fraud_amount,
  coalesce(CAST(avg(amount) FILTER (WHERE NOT is_fraud) AS DOUBLE), 0.0) AS avg_legit_amount,
  coalesce(100.0 * count_if(is_fraud) / nullif(count(*), 0), 0.0) > 5 AS is_high
FROM master WHERE amount >= 0
