WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), counts AS (
    SELECT column_name, code, count(*) AS n_rows
    FROM transactions UNPIVOT (code FOR column_name IN (etymd, scity, stocn))
    GROUP BY ALL
)
SELECT column_name, code, row_number() OVER ranked AS place, n_rows,
    (sum(n_rows) OVER ranked)::BIGINT AS cumulative_rows
FROM counts
WINDOW ranked AS (PARTITION BY column_name ORDER BY n_rows DESC, code)
QUALIFY 10 * cumulative_rows <= if(column_name = 'scity', 9, 10) * sum(n_rows) OVER (PARTITION BY column_name)
