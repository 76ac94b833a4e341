-- Clean tables and master from the raw tables, in DuckDB SQL: an independent
-- statement of the cleaning and enrichment rules, used to check the Spark jobs.
-- These are common table expressions; each query file is a SELECT over them.
money_ws AS (SELECT '[$,\s\x0B\p{Z}\x{85}]' AS pat),
txn_parsed AS (
  SELECT r.*,
    try_cast(regexp_replace(r.amount, (SELECT pat FROM money_ws), '', 'g') AS DECIMAL(18,2)) AS amt,
    CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(r.date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM transactions_raw r),
txn_checked AS (
  SELECT *,
    CASE
      WHEN id IS NULL AND date IS NULL AND client_id IS NULL AND card_id IS NULL
           AND amount IS NULL AND use_chip IS NULL AND merchant_id IS NULL
           AND merchant_name IS NULL AND merchant_city IS NULL AND merchant_state IS NULL
           AND zip IS NULL AND mcc IS NULL AND errors IS NULL THEN 'empty_row'
      WHEN id IS NULL OR client_id IS NULL OR card_id IS NULL THEN 'missing_key'
      WHEN amt IS NULL OR amt < 0 THEN 'invalid_amount'
      WHEN ts IS NULL THEN 'invalid_date'
    END AS reject
  FROM txn_parsed),
txn_outcomes AS (
  SELECT *, coalesce(reject, CASE WHEN row_number() OVER (PARTITION BY id, reject IS NULL ORDER BY row_seq) = 1
                                  THEN 'kept' ELSE 'duplicate' END) AS outcome
  FROM txn_checked),
clean_transactions AS (
  SELECT row_seq, id, CAST(ts AS TIMESTAMP) AS date, client_id, card_id, amt AS amount, use_chip,
         merchant_id, merchant_name, merchant_city, merchant_state, zip, mcc,
         coalesce(errors, 'None') AS errors
  FROM txn_outcomes WHERE outcome = 'kept'),
card_outcomes AS (
  SELECT *, CASE WHEN id IS NULL OR client_id IS NULL THEN 'missing_key'
                 WHEN row_number() OVER (PARTITION BY id, (id IS NULL OR client_id IS NULL) ORDER BY row_seq) = 1 THEN 'kept'
                 ELSE 'duplicate' END AS outcome
  FROM cards_raw),
clean_cards AS (
  SELECT row_seq, id, client_id, card_brand, card_type, card_number,
    CASE WHEN regexp_full_match(expires, '\d{1,2}/\d{4}')
              AND CAST(split_part(expires, '/', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(expires, '/', 2) AS INT), CAST(split_part(expires, '/', 1) AS INT), 1) END AS expires,
    CASE upper(has_chip) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS has_chip,
    num_cards_issued,
    try_cast(regexp_replace(credit_limit, (SELECT pat FROM money_ws), '', 'g') AS DECIMAL(18,2)) AS credit_limit,
    CASE WHEN regexp_full_match(acct_open_date, '\d{1,2}/\d{4}')
              AND CAST(split_part(acct_open_date, '/', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(acct_open_date, '/', 2) AS INT), CAST(split_part(acct_open_date, '/', 1) AS INT), 1) END AS acct_open_date,
    year_pin_last_changed,
    CASE regexp_replace(card_on_dark_web, '^[\s\x0B\p{Z}\x{85}]+|[\s\x0B\p{Z}\x{85}]+$', '', 'g')
         WHEN 'Yes' THEN true WHEN 'No' THEN false END AS card_on_dark_web
  FROM card_outcomes WHERE outcome = 'kept'),
user_checked AS (
  SELECT *, CASE
      WHEN credit_score IS NOT NULL AND credit_score NOT BETWEEN 300 AND 850 THEN 'invalid_credit_score'
      WHEN current_age IS NOT NULL AND current_age NOT BETWEEN 18 AND 110 THEN 'invalid_age'
      WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)
           OR isnan(latitude) OR isnan(longitude) THEN 'invalid_coordinates'
    END AS reject
  FROM users_raw),
user_outcomes AS (
  SELECT *, coalesce(reject, CASE WHEN row_number() OVER (PARTITION BY id, reject IS NULL ORDER BY row_seq) = 1
                                  THEN 'kept' ELSE 'duplicate' END) AS outcome
  FROM user_checked),
clean_users AS (
  SELECT row_seq, id, current_age, retirement_age, birth_year, birth_month, gender, address,
    latitude, longitude,
    try_cast(regexp_replace(per_capita_income, (SELECT pat FROM money_ws), '', 'g') AS DECIMAL(18,2)) AS per_capita_income,
    try_cast(regexp_replace(yearly_income, (SELECT pat FROM money_ws), '', 'g') AS DECIMAL(18,2)) AS yearly_income,
    try_cast(regexp_replace(total_debt, (SELECT pat FROM money_ws), '', 'g') AS DECIMAL(18,2)) AS total_debt,
    credit_score, num_credit_cards
  FROM user_outcomes WHERE outcome = 'kept'),
label_root AS (
  SELECT f.file_id, e.key, e.value, e.type, e.id AS pos
  FROM fraud_label_files f, json_each(f.body) e),
label_first AS (
  SELECT file_id, arg_min(type, pos) AS first_type, arg_min(value, pos) AS first_value
  FROM label_root GROUP BY file_id),
label_docs AS (
  SELECT f.file_id, f.body, lf.first_value,
    CASE WHEN json_type(f.body) = 'ARRAY' THEN 'records'
         WHEN json_type(f.body) = 'OBJECT' AND lf.first_type = 'OBJECT' THEN 'wrapped'
         WHEN json_type(f.body) = 'OBJECT' THEN 'flat' END AS layout
  FROM fraud_label_files f LEFT JOIN label_first lf USING (file_id)),
label_obj_items AS (
  SELECT d.file_id, d.layout, e.key, e.value, e.type, e.id AS pos
  FROM label_docs d,
       json_each(CASE WHEN d.layout = 'wrapped' THEN d.first_value ELSE d.body END) e
  WHERE d.layout IN ('wrapped', 'flat')),
label_obj_entries AS (
  SELECT file_id, layout, CAST(key AS VARCHAR) AS raw_id, CAST(arg_max(value, pos) AS VARCHAR) AS label_json,
         arg_max(type, pos) AS label_type, min(pos) AS first_pos
  FROM label_obj_items GROUP BY file_id, layout, key),
label_records AS (
  SELECT d.file_id, e.value AS rec, e.id AS rpos, e.type AS rtype
  FROM label_docs d, json_each(d.body) e WHERE d.layout = 'records'),
label_record_fields AS (
  SELECT r.file_id, r.rpos, f.key, f.value, f.type, f.id AS fpos
  FROM label_records r, json_each(r.rec) f WHERE r.rtype = 'OBJECT'),
label_field_order AS (
  SELECT file_id, key, row_number() OVER (PARTITION BY file_id ORDER BY min_r, min_f) AS forder
  FROM (SELECT file_id, key, min(rpos) AS min_r, arg_min(fpos, rpos) AS min_f
        FROM label_record_fields GROUP BY file_id, key)),
label_fields AS (
  SELECT file_id,
    coalesce(min_by(key, forder) FILTER (WHERE contains(lower(key), 'id')),
             min_by(key, forder) FILTER (WHERE forder = 1)) AS id_field,
    coalesce(min_by(key, forder) FILTER (WHERE contains(lower(key), 'fraud')),
             min_by(key, forder) FILTER (WHERE forder = 2)) AS label_field
  FROM label_field_order GROUP BY file_id),
label_record_values AS (
  SELECT v.file_id, v.rpos, v.key, arg_max(v.value, v.fpos) AS value, arg_max(v.type, v.fpos) AS type
  FROM label_record_fields v GROUP BY v.file_id, v.rpos, v.key),
label_rec_entries AS (
  SELECT r.file_id, r.rpos,
    CASE WHEN iv.type = 'VARCHAR' THEN iv.value ->> '$' WHEN iv.type = 'NULL' THEN NULL
         ELSE CAST(iv.value AS VARCHAR) END AS raw_id,
    CAST(lv.value AS VARCHAR) AS label_json, lv.type AS label_type
  FROM label_records r
  LEFT JOIN label_fields fl ON fl.file_id = r.file_id
  LEFT JOIN label_record_values iv ON iv.file_id = r.file_id AND iv.rpos = r.rpos AND iv.key = fl.id_field
  LEFT JOIN label_record_values lv ON lv.file_id = r.file_id AND lv.rpos = r.rpos AND lv.key = fl.label_field),
label_entries AS (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY first_pos) AS INTEGER) AS position,
         layout, raw_id, CASE WHEN label_type = 'NULL' THEN NULL ELSE label_json END AS raw_label,
         label_type
  FROM label_obj_entries
  UNION ALL
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY rpos) AS INTEGER) AS position,
         'records' AS layout, raw_id,
         CASE WHEN label_type = 'NULL' THEN NULL ELSE label_json END AS raw_label, label_type
  FROM label_rec_entries),
label_parsed AS (
  SELECT file_id, position,
    try_cast(trunc(try_cast(raw_id AS DECIMAL(38,6))) AS BIGINT) AS transaction_id,
    CASE WHEN label_type = 'BOOLEAN' THEN raw_label = 'true'
         WHEN label_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN CAST(raw_label AS DOUBLE) <> 0
         WHEN label_type = 'VARCHAR' THEN lower(regexp_replace(CAST(raw_label AS JSON) ->> '$',
                  '^[\s\x0B\p{Z}\x{85}]+|[\s\x0B\p{Z}\x{85}]+$', '', 'g')) IN ('yes', 'true', '1')
    END AS is_fraud
  FROM label_entries),
label_outcomes AS (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'invalid_id'
                 WHEN is_fraud IS NULL THEN 'invalid_label'
                 WHEN row_number() OVER (PARTITION BY transaction_id, is_fraud IS NULL
                                         ORDER BY file_id, position) = 1 THEN 'kept'
                 ELSE 'duplicate' END AS outcome
  FROM label_parsed),
clean_labels AS (
  SELECT transaction_id, is_fraud FROM label_outcomes WHERE outcome = 'kept'),
mcc_catalog AS (
  SELECT code, description,
    CASE WHEN n BETWEEN 1000 AND 1799 THEN 'Construction'
         WHEN n BETWEEN 2000 AND 3999 THEN 'Manufacturing / Transport'
         WHEN n BETWEEN 4000 AND 4999 THEN 'Transport / Utilities'
         WHEN n BETWEEN 5000 AND 5999 THEN 'Retail'
         WHEN n BETWEEN 6000 AND 6999 THEN 'Finance / Insurance'
         WHEN n BETWEEN 7000 AND 7999 THEN 'Hospitality / Entertainment'
         WHEN n BETWEEN 8000 AND 8999 THEN 'Professional Services / Health'
         WHEN n BETWEEN 9000 AND 9999 THEN 'Government / Public Services'
         ELSE 'Other' END AS category_group
  FROM (SELECT code, description,
          CASE WHEN regexp_full_match(code, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(code) AS DECIMAL(38,0)) END AS n
        FROM mcc_codes)),
master AS (
  SELECT t.*, CAST(year(t.date) AS INTEGER) AS year, strftime(t.date, '%Y-%m') AS month,
    l.transaction_id IS NOT NULL AS is_labeled, coalesce(l.is_fraud, false) AS is_fraud,
    CASE WHEN c.code IS NOT NULL THEN c.description ELSE 'Unknown' END AS mcc_desc,
    CASE WHEN c.code IS NOT NULL THEN c.category_group ELSE 'Other' END AS mcc_group,
    k.card_type
  FROM clean_transactions t
  LEFT JOIN clean_labels l ON t.id = l.transaction_id
  LEFT JOIN mcc_catalog c ON t.mcc = c.code
  LEFT JOIN clean_cards k ON t.card_id = k.id),
scored_pairs AS (
  SELECT s.model_id, s.transaction_id, s.fraud_score AS score, m.is_fraud AS label
  FROM fraud_scores s JOIN master m ON s.transaction_id = m.id
  WHERE s.fraud_score IS NOT NULL AND NOT isnan(s.fraud_score)),
features AS (
  SELECT year, month, (SELECT min(year) FROM master) AS first_year, unnest(['use_chip', 'merchant_state', 'mcc_group', 'card_type', 'amount']) AS feature,
    unnest([use_chip, merchant_state, mcc_group, card_type, CAST(least(floor(least(amount, 2000) * 60 / 2000) + 1, 60) AS INTEGER)::VARCHAR]) AS value
  FROM master),
placed AS (
  SELECT merchant_id, latitude, longitude, count(*) AS n_txn, count(*) FILTER (WHERE is_fraud) AS n_fraud
  FROM master JOIN merchants USING (merchant_id)
  WHERE use_chip IS DISTINCT FROM 'Online Transaction' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL)
