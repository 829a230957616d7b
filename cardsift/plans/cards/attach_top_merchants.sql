WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), top AS (
    SELECT cano, mchno AS mode_mchno, count(*) AS n
    FROM transactions
    WHERE mchno IS NOT NULL
    GROUP BY cano, mchno
    QUALIFY n = max(n) OVER (PARTITION BY cano)
)
SELECT split, row_ord, mode_mchno, cano, coalesce(n, 0) AS mode_rows
FROM transactions LEFT JOIN top USING (cano)
