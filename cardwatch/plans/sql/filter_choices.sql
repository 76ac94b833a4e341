SELECT DISTINCT 'card_type' AS filter, card_type AS value FROM master WHERE card_type IS NOT NULL
UNION ALL
SELECT DISTINCT 'mcc_group', mcc_group FROM master WHERE mcc_group IS NOT NULL
