SELECT 'desc' AS level, mcc_group, mcc_desc, count(*) AS n_fraud,
  CAST(sum(amount) AS DECIMAL(38,2)) AS fraud_amount
FROM master WHERE is_fraud GROUP BY mcc_group, mcc_desc
UNION ALL
SELECT 'group', mcc_group, NULL, count(*), CAST(sum(amount) AS DECIMAL(38,2))
FROM master WHERE is_fraud GROUP BY mcc_group
