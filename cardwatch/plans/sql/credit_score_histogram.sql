WITH b AS (
  SELECT CAST(least(greatest(floor((credit_score - 300) * 40 / 550.0) + 1, 1), 40) AS INTEGER) AS bin
  FROM clean_users WHERE credit_score IS NOT NULL)
SELECT bin, CAST(300 + (bin - 1) * 13.75 AS DOUBLE) AS lo, CAST(300 + bin * 13.75 AS DOUBLE) AS hi,
  count(*) AS n FROM b GROUP BY bin
