WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), texts AS (
    SELECT COLUMNS(['chid', 'cano', 'etymd', 'mcc', 'stocn', 'scity', 'stscd', 'hcefg', 'csmcu'])::VARCHAR
    FROM transactions
), counts AS (
    SELECT column_name, value, count(*) AS n_rows, count(value) AS n_known
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(value, 'nan') AS value_text, value IS NULL AS is_missing, n_rows,
    nullif(n_known, 0) / sum(n_known) OVER (PARTITION BY column_name) AS share
FROM counts
