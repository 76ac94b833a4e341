SELECT model_id,
  CAST(count_if(score < 0.5 AND NOT label) AS BIGINT) AS tn,
  CAST(count_if(score >= 0.5 AND NOT label) AS BIGINT) AS fp,
  CAST(count_if(score < 0.5 AND label) AS BIGINT) AS fn,
  CAST(count_if(score >= 0.5 AND label) AS BIGINT) AS tp
FROM scored_pairs GROUP BY model_id
