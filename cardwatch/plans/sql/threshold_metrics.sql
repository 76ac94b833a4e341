WITH c AS (
  SELECT model_id, count_if(score >= 0.5 AND label) AS tp, count_if(score >= 0.5 AND NOT label) AS fp,
    count_if(score < 0.5 AND label) AS fn, count_if(score < 0.5 AND NOT label) AS tn
  FROM scored_pairs GROUP BY model_id)
SELECT model_id,
  coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision,
  coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
  coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0.0) AS f1,
  (tp + tn) / CAST(tp + fp + fn + tn AS DOUBLE) AS accuracy
FROM c
