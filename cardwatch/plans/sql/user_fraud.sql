SELECT client_id, count(*) AS n_fraud, CAST(sum(amount) AS DECIMAL(38,2)) AS fraud_amount
FROM master WHERE is_fraud GROUP BY client_id
