WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord, cano, locdt,
    coalesce(locdt - lag(locdt) OVER (PARTITION BY cano ORDER BY locdt, loctm, part, row_ord), -1) AS diff_locdt
FROM transactions
