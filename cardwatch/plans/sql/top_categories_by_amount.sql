WITH c AS (
  SELECT mcc_desc, count(*) AS n_txn, CAST(count_if(is_fraud) AS BIGINT) AS n_fraud,
    CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(38,2)) AS fraud_amount,
    100.0 * count_if(is_fraud) / count(*) AS fraud_rate_pct
  FROM master WHERE mcc_desc IS NOT NULL GROUP BY mcc_desc),
t AS (SELECT * FROM c ORDER BY n_fraud DESC, mcc_desc COLLATE "C" LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY fraud_amount DESC, mcc_desc COLLATE "C") AS INTEGER) AS rank,
  mcc_desc, n_txn, n_fraud, fraud_amount, fraud_rate_pct
FROM t ORDER BY fraud_amount DESC, mcc_desc COLLATE "C" LIMIT 15
