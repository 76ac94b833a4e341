SELECT 'transactions_raw' AS "table", (SELECT count(*) FROM transactions_raw) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM transactions_raw)) AS n_duplicates
UNION ALL SELECT 'cards_raw', (SELECT count(*) FROM cards_raw) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM cards_raw))
UNION ALL SELECT 'users_raw', (SELECT count(*) FROM users_raw) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM users_raw))
UNION ALL SELECT 'fraud_label_files', (SELECT count(*) FROM fraud_label_files) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM fraud_label_files))
UNION ALL SELECT 'fraud_scores', (SELECT count(*) FROM fraud_scores) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (score_id) FROM fraud_scores))
UNION ALL SELECT 'mcc_codes', (SELECT count(*) FROM mcc_codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mcc_codes))
UNION ALL SELECT 'fraud_models', (SELECT count(*) FROM fraud_models) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_models))
