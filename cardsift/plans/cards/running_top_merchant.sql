WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), counted AS (
    SELECT *, count(mchno) OVER (PARTITION BY cano, mchno ORDER BY locdt, loctm, part, row_ord) AS visits
    FROM transactions
)
SELECT split, row_ord, cano, arg_min(mchno, {'behind': -visits, 'name': mchno}) OVER history AS mode_mchno,
    max(visits) OVER history AS mode_rows
FROM counted
WINDOW history AS (PARTITION BY cano ORDER BY locdt, loctm, part, row_ord)
