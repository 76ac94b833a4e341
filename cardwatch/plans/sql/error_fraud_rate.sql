SELECT error, count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  100.0 * count_if(is_fraud) / count(*) AS fraud_rate_pct
FROM (SELECT unnest(string_split(errors, ',')) AS error, is_fraud FROM master)
GROUP BY error
