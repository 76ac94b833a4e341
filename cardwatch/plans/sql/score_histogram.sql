WITH b AS (
  SELECT model_id, label AS is_fraud,
    CAST(least(greatest(floor(score * 60.0) + 1, 1), 60) AS INTEGER) AS bin
  FROM scored_pairs)
SELECT model_id, is_fraud, bin, (bin - 1) / 60.0 AS lo, bin / 60.0 AS hi, count(*) AS n
FROM b GROUP BY model_id, is_fraud, bin
