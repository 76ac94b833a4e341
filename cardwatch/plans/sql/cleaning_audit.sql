SELECT outcome, n_rows, 100.0 * n_rows / sum(n_rows) OVER () AS pct
FROM (SELECT outcome, count(*) AS n_rows FROM txn_outcomes GROUP BY outcome)
UNION ALL
SELECT 'read', count(*), CASE WHEN count(*) > 0 THEN 100.0 ELSE 0.0 END FROM transactions_raw
