WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord, cano, chid, arg_min(chid, [part, row_ord]) OVER (PARTITION BY cano) AS holder,
    holder IS DISTINCT FROM chid AS changed
FROM transactions
