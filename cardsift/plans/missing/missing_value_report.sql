WITH fields AS (
    SELECT 'train' AS split, column_name, column_type FROM (DESCRIBE txn_labelled)
    UNION ALL
    SELECT 'public', column_name, column_type FROM (DESCRIBE txn_unlabelled)
), gaps AS (
    SELECT 'train' AS split, acqic AS acquirer, COLUMNS(* EXCLUDE (row_ord)) IS NULL FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, acqic AS acquirer, COLUMNS(* EXCLUDE (row_ord)) IS NULL FROM txn_unlabelled
), cells AS (
    UNPIVOT gaps ON COLUMNS(* EXCLUDE (split, acquirer)) INTO NAME column_name VALUE is_missing
), counts AS (
    SELECT split, column_name, column_type, count(is_missing) AS n_rows, count(*) FILTER (is_missing) AS n_missing
    FROM fields LEFT JOIN cells USING (split, column_name)
    WHERE column_name <> 'row_ord'
    GROUP BY ALL
), worst AS (
    SELECT split, column_name, acquirer, count(*) AS n
    FROM cells
    WHERE is_missing AND acquirer IS NOT NULL
    GROUP BY split, column_name, acquirer
    QUALIFY row_number() OVER (PARTITION BY split, column_name ORDER BY n DESC, acquirer) = 1
)
SELECT split, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    n_rows, n_missing, n_missing / nullif(n_rows, 0) AS missing_rate,
    n_missing / nullif(sum(n_missing) OVER (PARTITION BY split), 0) AS missing_share,
    acquirer AS top_acqic, coalesce(n, 0) AS top_acqic_missing
FROM counts LEFT JOIN worst USING (split, column_name)
