SELECT count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud FROM master WHERE amount >= 0
