WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT cano, row_number() OVER (ORDER BY min([part, row_ord])) AS place, count(*) AS n_rows
FROM transactions
GROUP BY cano
