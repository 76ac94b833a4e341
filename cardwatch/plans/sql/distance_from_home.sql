SELECT t.id, t.client_id, t.merchant_id,
  CASE WHEN t.use_chip IS DISTINCT FROM 'Online Transaction' AND m.merchant_id IS NOT NULL AND u.id IS NOT NULL
    THEN 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(m.latitude - u.latitude) / 2) ^ 2
    + cos(radians(u.latitude)) * cos(radians(m.latitude)) * sin(radians(m.longitude - u.longitude) / 2) ^ 2))) END AS distance_km
FROM clean_transactions t
LEFT JOIN merchants m ON t.merchant_id = m.merchant_id AND m.latitude BETWEEN -90 AND 90 AND m.longitude BETWEEN -180 AND 180
LEFT JOIN clean_users u ON t.client_id = u.id
