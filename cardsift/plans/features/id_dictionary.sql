WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), seen AS (
    SELECT column_name, id_value, min([part, row_ord]) AS first_seen, count(*) AS n_rows
    FROM transactions UNPIVOT INCLUDE NULLS (id_value FOR column_name IN (chid, cano, mchno, acqic))
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first_seen) - 1 AS code, id_value,
    if(first_seen[1] = 0, 'train', 'public') AS first_split, first_seen[2] AS first_row_ord, n_rows
FROM seen
