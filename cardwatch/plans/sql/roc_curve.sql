WITH sc AS (
  SELECT model_id, score, pos, neg,
    sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS cum_pos,
    sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS cum_neg,
    sum(pos) OVER (PARTITION BY model_id) AS total_pos,
    sum(neg) OVER (PARTITION BY model_id) AS total_neg
  FROM (SELECT model_id, score, count_if(label) AS pos, count_if(NOT label) AS neg
        FROM scored_pairs GROUP BY model_id, score))
SELECT model_id, score AS threshold, cum_neg / nullif(CAST(total_neg AS DOUBLE), 0) AS fpr,
  cum_pos / nullif(CAST(total_pos AS DOUBLE), 0) AS tpr FROM sc
UNION ALL
SELECT model_id, CAST('inf' AS DOUBLE), CASE WHEN count_if(NOT label) > 0 THEN 0.0 END,
  CASE WHEN count_if(label) > 0 THEN 0.0 END FROM scored_pairs GROUP BY model_id
