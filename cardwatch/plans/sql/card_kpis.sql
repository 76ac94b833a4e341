SELECT count(*) AS n_cards, CAST(count_if(card_on_dark_web) AS BIGINT) AS n_dark_web,
  coalesce(100.0 * count_if(card_on_dark_web) / nullif(count(*), 0), 0.0) AS pct_dark_web,
  CAST(count_if(has_chip = false) AS BIGINT) AS n_no_chip,
  CAST(avg(credit_limit) AS DOUBLE) AS avg_credit_limit
FROM clean_cards
