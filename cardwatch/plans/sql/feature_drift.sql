SELECT feature, month, n_txn, sum((q - p) * ln(q / p)) AS psi FROM (
  SELECT feature, month, n_txn, (coalesce(now, 0) + 1) / (n_txn + k) AS q, (early + 1) / (n_early + k) AS p
  FROM (SELECT *, count(*) OVER (PARTITION BY feature) AS k, sum(early) OVER (PARTITION BY feature) AS n_early
        FROM (SELECT feature, value, count(*) FILTER (WHERE year = first_year) AS early FROM features GROUP BY ALL))
  JOIN (SELECT month, count(*) / 5 AS n_txn FROM features WHERE year > first_year GROUP BY month) ON true
  LEFT JOIN (SELECT feature AS f, value AS v, month AS m, count(*) AS now FROM features GROUP BY ALL)
    ON f = feature AND m = month AND v IS NOT DISTINCT FROM value)
GROUP BY feature, month, n_txn
