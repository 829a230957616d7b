WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT cano, mchno, count(*) AS n_rows
FROM transactions
WHERE mchno IS NOT NULL
GROUP BY cano, mchno
QUALIFY n_rows = max(n_rows) OVER (PARTITION BY cano)
