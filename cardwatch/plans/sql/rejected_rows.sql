SELECT 'transactions' AS "table", row_seq, outcome AS reason FROM txn_outcomes WHERE outcome <> 'kept'
UNION ALL
SELECT 'cards', row_seq, outcome FROM card_outcomes WHERE outcome <> 'kept'
UNION ALL
SELECT 'users', row_seq, outcome FROM user_outcomes WHERE outcome <> 'kept'
