WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT scity, (row_number() OVER (ORDER BY count(*) DESC, scity))::INT AS place, count(*) AS n_rows,
    count(*) FILTER (stocn = 0 AND label = 0) AS domestic_normal,
    count(*) FILTER (stocn = 0 AND label = 1) AS domestic_fraud,
    count(*) FILTER (stocn = 0 AND split = 'public') AS domestic_unlabelled
FROM transactions
WHERE scity IS NOT NULL
GROUP BY scity
QUALIFY place <= 10
