SELECT * FROM clean_cards
