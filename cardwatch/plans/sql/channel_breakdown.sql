SELECT use_chip, is_fraud, count(*) AS n_txn FROM master WHERE use_chip IS NOT NULL
GROUP BY use_chip, is_fraud
