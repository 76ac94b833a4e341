SELECT month, count(*) AS n_txn, CAST(count_if(is_labeled) AS BIGINT) AS n_labeled,
  CAST(count_if(is_fraud) AS BIGINT) AS n_fraud, 100.0 * count_if(is_labeled) / count(*) AS pct_labeled
FROM master GROUP BY month
