WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), cells AS (
    SELECT split, row_ord, field, value
    FROM transactions UNPIVOT INCLUDE NULLS (value FOR field IN (locdt, loctm, conam, iterm, flam1, csmam))
), scales AS (
    SELECT field, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY field
), scaled AS (
    SELECT split, row_ord, field, (value - mean) / deviation AS z FROM cells LEFT JOIN scales USING (field)
)
SELECT * FROM scaled PIVOT (first(z) FOR field IN ('locdt', 'loctm', 'conam', 'iterm', 'flam1', 'csmam'))
