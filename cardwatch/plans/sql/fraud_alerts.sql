WITH s AS (
  SELECT p.transaction_id, max(p.fraud_score) AS fraud_score
  FROM fraud_scores p JOIN master m ON m.id = p.transaction_id
  WHERE p.model_id = 102 AND p.fraud_score IS NOT NULL AND NOT isnan(p.fraud_score)
  GROUP BY p.transaction_id)
SELECT s.transaction_id, CAST(102 AS BIGINT) AS model_id, s.fraud_score, m.client_id, m.amount,
  'open' AS status,
  CASE WHEN s.fraud_score >= 0.9 THEN 'critical' WHEN s.fraud_score >= 0.75 THEN 'high'
       WHEN s.fraud_score >= 0.6 THEN 'medium' ELSE 'low' END AS severity
FROM s JOIN master m ON m.id = s.transaction_id
WHERE s.fraud_score >= (SELECT decision_threshold FROM fraud_models WHERE model_id = 102)
