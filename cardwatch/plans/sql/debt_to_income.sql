SELECT id, yearly_income, total_debt, credit_score,
  CASE WHEN yearly_income <> 0 AND total_debt IS NOT NULL THEN
    CASE WHEN CAST(total_debt AS DOUBLE) / CAST(yearly_income AS DOUBLE) > 5 THEN 5.0
         ELSE CAST(total_debt AS DOUBLE) / CAST(yearly_income AS DOUBLE) END END AS dti
FROM clean_users WHERE id IS NOT NULL
