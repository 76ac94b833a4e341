SELECT merchant_id, count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
  100.0 * count_if(is_fraud) / count(*) AS fraud_rate_pct,
  100.0 * (count_if(is_fraud) + 50 * 0.03) / (count(*) + 50.0) AS smoothed_rate_pct
FROM master WHERE merchant_id IS NOT NULL GROUP BY merchant_id
