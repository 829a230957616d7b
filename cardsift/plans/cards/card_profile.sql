WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT cano, count(*) AS n_rows, count(DISTINCT chid) AS n_holders, n_holders > 1 AS is_shared,
    count(label) AS labelled, count(*) FILTER (label = 1) AS frauds, avg(ecfg) FILTER (split = 'train') AS online_share
FROM transactions
GROUP BY cano
