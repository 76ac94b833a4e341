WITH b AS (
  SELECT is_fraud, CAST(least(greatest(floor(least(amount, 2000.00) * 60 / 2000.00) + 1, 1), 60) AS INTEGER) AS bin
  FROM master)
SELECT is_fraud, bin, (bin - 1) * 2000.0 / 60 AS lo, bin * 2000.0 / 60 AS hi, count(*) AS n
FROM b GROUP BY is_fraud, bin
