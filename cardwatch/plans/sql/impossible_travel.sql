SELECT * FROM (
  SELECT b.id, b.card_id, b.date, b.previous_id, 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km,
    (epoch_us(b.date) - epoch_us(b.previous_date)) / 3.6e9 AS hours
  FROM (SELECT *, lag(id) OVER w AS previous_id, lag(date) OVER w AS previous_date, lag(merchant_id) OVER w AS previous_merchant
        FROM clean_transactions t JOIN merchants m USING (merchant_id)
        WHERE t.use_chip IS DISTINCT FROM 'Online Transaction' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        WINDOW w AS (PARTITION BY card_id ORDER BY date, id)) b
  JOIN merchants a ON b.previous_merchant = a.merchant_id)
WHERE distance_km > 900 * hours
