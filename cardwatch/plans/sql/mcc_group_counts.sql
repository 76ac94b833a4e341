SELECT category_group, count(*) AS n_codes FROM mcc_catalog GROUP BY category_group
