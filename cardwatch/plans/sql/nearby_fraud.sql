SELECT a.merchant_id, count(*) AS n_merchants, sum(b.n_txn) AS n_txn, sum(b.n_fraud) AS n_fraud, 100.0 * sum(b.n_fraud) / sum(b.n_txn) AS fraud_rate_pct
FROM placed a JOIN placed b
  ON 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 50
GROUP BY a.merchant_id
