SELECT card_brand, count(*) AS n_cards, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean_cards WHERE card_brand IS NOT NULL GROUP BY card_brand
