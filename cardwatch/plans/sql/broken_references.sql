SELECT 'transactions.client_id' AS relation, client_id::VARCHAR AS value, count(*) AS n_rows FROM clean_transactions a WHERE client_id IS NOT NULL AND NOT EXISTS (FROM clean_users b WHERE b.id = a.client_id) GROUP BY client_id
UNION ALL
SELECT 'cards.client_id' AS relation, client_id::VARCHAR AS value, count(*) AS n_rows FROM clean_cards a WHERE client_id IS NOT NULL AND NOT EXISTS (FROM clean_users b WHERE b.id = a.client_id) GROUP BY client_id
UNION ALL
SELECT 'transactions.card_id' AS relation, card_id::VARCHAR AS value, count(*) AS n_rows FROM clean_transactions a WHERE card_id IS NOT NULL AND NOT EXISTS (FROM clean_cards b WHERE b.id = a.card_id) GROUP BY card_id
UNION ALL
SELECT 'transactions.mcc' AS relation, mcc::VARCHAR AS value, count(*) AS n_rows FROM clean_transactions a WHERE mcc IS NOT NULL AND NOT EXISTS (FROM mcc_catalog b WHERE b.code = a.mcc) GROUP BY mcc
UNION ALL
SELECT 'transactions.merchant_id' AS relation, merchant_id::VARCHAR AS value, count(*) AS n_rows FROM clean_transactions a WHERE merchant_id IS NOT NULL AND NOT EXISTS (FROM merchants b WHERE b.merchant_id = a.merchant_id) GROUP BY merchant_id
UNION ALL
SELECT 'labels.transaction_id' AS relation, transaction_id::VARCHAR AS value, count(*) AS n_rows FROM clean_labels a WHERE transaction_id IS NOT NULL AND NOT EXISTS (FROM clean_transactions b WHERE b.id = a.transaction_id) GROUP BY transaction_id
UNION ALL
SELECT 'scores.transaction_id' AS relation, transaction_id::VARCHAR AS value, count(*) AS n_rows FROM fraud_scores a WHERE transaction_id IS NOT NULL AND NOT EXISTS (FROM clean_transactions b WHERE b.id = a.transaction_id) GROUP BY transaction_id
UNION ALL
SELECT 'scores.model_id' AS relation, model_id::VARCHAR AS value, count(*) AS n_rows FROM fraud_scores a WHERE model_id IS NOT NULL AND NOT EXISTS (FROM fraud_models b WHERE b.model_id = a.model_id) GROUP BY model_id
