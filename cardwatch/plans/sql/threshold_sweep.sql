WITH t AS (SELECT DISTINCT p.model_id, g.k / 100.0 AS threshold
           FROM scored_pairs p, range(0, 101) g(k)),
c AS (
  SELECT t.model_id, t.threshold,
    count_if(p.score >= t.threshold AND p.label) AS tp,
    count_if(p.score >= t.threshold AND NOT p.label) AS fp,
    count_if(p.score < t.threshold AND p.label) AS fn,
    count_if(p.score < t.threshold AND NOT p.label) AS tn
  FROM t JOIN scored_pairs p ON p.model_id = t.model_id GROUP BY t.model_id, t.threshold)
SELECT model_id, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision,
  coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
  coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0.0) AS f1
FROM c
