WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord, chid, cano,
    CASE WHEN chid IS NOT NULL THEN row_number() OVER history END AS sequence_no,
    CASE WHEN chid IS NOT NULL THEN count(DISTINCT cano) OVER history END AS cards_so_far
FROM transactions
WINDOW history AS (PARTITION BY chid ORDER BY locdt, loctm, part, row_ord)
