WITH f AS (
  SELECT client_id, count(*) AS n_fraud, CAST(sum(amount) AS DECIMAL(38,2)) AS fraud_amount
  FROM master WHERE is_fraud GROUP BY client_id ORDER BY n_fraud DESC, client_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY f.n_fraud DESC, f.client_id) AS INTEGER) AS rank,
  f.client_id, f.n_fraud, f.fraud_amount, u.credit_score, u.yearly_income
FROM f LEFT JOIN clean_users u ON u.id = f.client_id
