WITH sc AS (
  SELECT model_id, score,
    sum(pos) OVER (PARTITION BY model_id ORDER BY score DESC) AS cum_pos,
    sum(neg) OVER (PARTITION BY model_id ORDER BY score DESC) AS cum_neg,
    sum(pos) OVER (PARTITION BY model_id) AS total_pos
  FROM (SELECT model_id, score, count_if(label) AS pos, count_if(NOT label) AS neg
        FROM scored_pairs GROUP BY model_id, score))
SELECT model_id, score AS threshold,
  CASE WHEN total_pos = 0 THEN 1.0 ELSE cum_pos / CAST(total_pos AS DOUBLE) END AS recall,
  cum_pos / CAST(cum_pos + cum_neg AS DOUBLE) AS precision FROM sc
UNION ALL
SELECT DISTINCT model_id, CAST(NULL AS DOUBLE), 0.0, 1.0 FROM scored_pairs
