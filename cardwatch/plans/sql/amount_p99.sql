SELECT CAST(quantile_cont(CAST(amount AS DOUBLE), 0.99) AS DOUBLE) AS amount_p99 FROM master
