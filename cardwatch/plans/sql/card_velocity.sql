SELECT id, card_id, date,
  count(*) OVER hour AS n_txn_1h, CAST(coalesce(sum(amount) OVER hour, 0) AS DECIMAL(38,2)) AS amount_1h,
  count(*) OVER day AS n_txn_1d, CAST(coalesce(sum(amount) OVER day, 0) AS DECIMAL(38,2)) AS amount_1d
FROM clean_transactions
WINDOW
  hour AS (PARTITION BY card_id ORDER BY date RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING),
  day AS (PARTITION BY card_id ORDER BY date RANGE BETWEEN INTERVAL 86400 SECOND PRECEDING AND INTERVAL 1 SECOND PRECEDING)
