SELECT merchant_state, count(*) AS n_fraud, CAST(sum(amount) AS DECIMAL(38,2)) AS fraud_amount
FROM master WHERE is_fraud AND merchant_state IS NOT NULL GROUP BY merchant_state
