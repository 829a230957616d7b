WITH cells AS (
    UNPIVOT (SELECT label, COLUMNS(* EXCLUDE (row_ord, label)) IS NULL FROM txn_labelled)
    ON COLUMNS(* EXCLUDE (label)) INTO NAME column_name VALUE is_missing
), counts AS (
    SELECT column_name, label, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing
    FROM cells
    GROUP BY ALL
)
SELECT *, n_rows - n_missing AS n_present, n_missing / n_rows AS missing_rate,
    sum(n_missing) OVER field / sum(n_rows) OVER field * n_rows AS expected_missing
FROM counts
WINDOW field AS (PARTITION BY column_name)
