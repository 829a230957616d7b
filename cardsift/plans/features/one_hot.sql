WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), cells AS (
    SELECT split, row_ord, unnest(range(7)) AS field, unnest([etymd, mcc, stocn, scity, stscd, hcefg, csmcu]) AS code
    FROM transactions
), vocabulary AS (
    SELECT field, code, (row_number() OVER (ORDER BY field, code) - 1)::INT AS slot
    FROM cells
    WHERE split = 'train' AND code IS NOT NULL
    GROUP BY field, code
)
SELECT split, row_ord, (SELECT count(*)::INT FROM vocabulary) AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot
FROM cells LEFT JOIN vocabulary USING (field, code)
GROUP BY split, row_ord
