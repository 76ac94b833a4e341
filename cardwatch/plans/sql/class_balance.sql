SELECT CAST(count_if(is_fraud) AS BIGINT) AS n_fraud, CAST(count_if(NOT is_fraud) AS BIGINT) AS n_legit,
  coalesce(100.0 * count_if(is_fraud) / nullif(count(*), 0), 0.0) AS pct_fraud,
  coalesce(100.0 * count_if(NOT is_fraud) / nullif(count(*), 0), 0.0) AS pct_legit,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(is_fraud) / count(*) < 10 END AS severe_imbalance
FROM clean_labels
