SELECT * FROM mcc_catalog
