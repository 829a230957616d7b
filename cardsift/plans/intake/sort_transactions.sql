WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord,
    row_number() OVER (ORDER BY locdt, loctm, chid NULLS LAST, cano, part, row_ord) AS sort_position,
    txkey, locdt, loctm, chid, cano
FROM transactions
