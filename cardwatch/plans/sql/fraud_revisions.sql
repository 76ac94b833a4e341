SELECT k.known_at, month, count(*) AS n_txn, count(l.is_fraud) AS n_labeled, count(*) FILTER (WHERE l.is_fraud) AS n_fraud,
  coalesce(sum(amount) FILTER (WHERE l.is_fraud), 0) AS fraud_amount
FROM (SELECT DISTINCT received_at AS known_at FROM fraud_label_files) k JOIN master m ON true
LEFT JOIN (SELECT t.received_at AS known_at, p.transaction_id, arg_min(p.is_fraud, (p.file_id, p.position)) AS is_fraud
           FROM (SELECT DISTINCT received_at FROM fraud_label_files) t
           JOIN fraud_label_files f ON f.received_at <= t.received_at JOIN label_parsed p ON p.file_id = f.file_id
           WHERE p.transaction_id IS NOT NULL AND p.is_fraud IS NOT NULL GROUP BY ALL) l
  ON l.known_at = k.known_at AND l.transaction_id = m.id
GROUP BY k.known_at, month
