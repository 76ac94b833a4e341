SELECT month, is_fraud, count(*) AS n_txn, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM master WHERE amount >= 0 GROUP BY month, is_fraud
