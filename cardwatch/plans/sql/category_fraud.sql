SELECT mcc_desc, count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
  100.0 * count_if(is_fraud) / count(*) AS fraud_rate_pct
FROM master WHERE mcc_desc IS NOT NULL GROUP BY mcc_desc
