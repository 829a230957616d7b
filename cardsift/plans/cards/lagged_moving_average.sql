WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord, conam, CASE WHEN count(conam) OVER earlier = 5 THEN avg(conam) OVER earlier END AS moving_average
FROM transactions
WINDOW earlier AS (ORDER BY part, row_ord ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
