WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), merged AS (
    SELECT *, arg_min(chid, [part, row_ord]) OVER (PARTITION BY cano) AS holder FROM transactions
), held AS (
    SELECT *, count(DISTINCT cano) OVER (PARTITION BY holder) AS cards FROM merged WHERE holder IS NOT NULL
)
SELECT cards, count(DISTINCT holder) AS n_holders, count(*) AS n_rows, count(label) AS labelled,
    count(*) FILTER (label = 1) AS frauds, frauds / n_rows AS fraud_per_row, avg(label) AS fraud_rate
FROM held
GROUP BY cards
