WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT * EXCLUDE (part), (row_number() OVER (ORDER BY part, row_ord))::INT AS place
FROM transactions
QUALIFY place <= 10
