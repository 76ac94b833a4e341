SELECT card_type, count(*) AS n_cards, CAST(count_if(card_on_dark_web) AS BIGINT) AS n_dark_web,
  100.0 * count_if(card_on_dark_web) / count(*) AS risk_rate_pct
FROM clean_cards WHERE card_type IS NOT NULL GROUP BY card_type
