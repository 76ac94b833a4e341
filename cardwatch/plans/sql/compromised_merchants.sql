SELECT merchant_id, count(DISTINCT card_id) AS n_cards, count(DISTINCT card_id) FILTER (WHERE exposing) AS n_exposed,
  100.0 * count(DISTINCT card_id) FILTER (WHERE exposing) / count(DISTINCT card_id) AS exposed_pct,
  min(date) FILTER (WHERE exposing) AS first_exposure, max(date) FILTER (WHERE exposing) AS last_exposure
FROM (SELECT merchant_id, card_id, date, coalesce(date < first_fraud AND date >= first_fraud - INTERVAL 720 HOURS, false) AS exposing
      FROM master LEFT JOIN (SELECT card_id, min(date) AS first_fraud FROM master WHERE is_fraud GROUP BY card_id) USING (card_id)
      WHERE merchant_id IS NOT NULL)
GROUP BY merchant_id HAVING n_exposed > 0
