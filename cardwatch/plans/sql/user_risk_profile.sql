SELECT client_id, count(*) AS n_txn, CAST(avg(amount) AS DOUBLE) AS avg_amount,
  CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
  CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
  min(date) AS first_date, max(date) AS last_date,
  CAST(count(DISTINCT month) AS INTEGER) AS active_months,
  count(*) / count(DISTINCT month) AS txn_per_month,
  (count_if(is_fraud) + 20 * 0.03) / (count(*) + 20.0) AS risk_score
FROM master GROUP BY client_id
