WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), cells AS (
    UNPIVOT (SELECT split, row_ord, label, COLUMNS(* EXCLUDE (split, part, row_ord, label)) IS NULL FROM transactions)
    ON COLUMNS(* EXCLUDE (split, row_ord, label)) INTO NAME column_name VALUE is_missing
), scoped AS (
    SELECT unnest([split, CASE label WHEN 0 THEN 'normal' WHEN 1 THEN 'fraud' END]) AS scope,
        (count(*) FILTER (is_missing))::INT AS n_missing
    FROM cells
    GROUP BY split, row_ord, label
)
SELECT scope, n_missing, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM scoped
WHERE scope IS NOT NULL
GROUP BY scope, n_missing
