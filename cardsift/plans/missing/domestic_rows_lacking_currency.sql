SELECT * FROM txn_labelled WHERE stocn = 0 AND csmcu IS NULL
