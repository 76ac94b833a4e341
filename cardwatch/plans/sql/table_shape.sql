SELECT 'transactions_raw' AS "table", count(*) AS n_rows, 14 AS n_columns FROM transactions_raw
UNION ALL SELECT 'cards_raw', count(*), 13 FROM cards_raw
UNION ALL SELECT 'users_raw', count(*), 15 FROM users_raw
UNION ALL SELECT 'fraud_label_files', count(*), 4 FROM fraud_label_files
UNION ALL SELECT 'fraud_scores', count(*), 6 FROM fraud_scores
UNION ALL SELECT 'mcc_codes', count(*), 2 FROM mcc_codes
UNION ALL SELECT 'fraud_models', count(*), 6 FROM fraud_models
