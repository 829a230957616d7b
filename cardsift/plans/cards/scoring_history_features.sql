WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY locdt, loctm, part, row_ord) AS turn FROM transactions
), counted AS (
    SELECT *, count(mchno) OVER (PARTITION BY cano, mchno ORDER BY turn) AS visits FROM ordered
)
SELECT row_ord, txkey, count(*) OVER earlier AS prior_rows,
    coalesce(locdt - last(locdt) OVER earlier, -1) AS diff_locdt,
    count(*) FILTER (label = 1) OVER earlier AS prior_frauds,
    locdt - min(locdt) FILTER (label = 1) OVER earlier AS days_since_first_fraud,
    CASE WHEN count(conam) OVER last_three = 3 THEN avg(conam) OVER last_three END AS mean_last_3,
    arg_min(mchno, {'behind': -visits, 'name': mchno}) OVER earlier AS usual_mchno,
    CASE WHEN chid IS NOT NULL THEN count(DISTINCT cano) OVER (PARTITION BY chid ORDER BY turn) END AS holder_cards
FROM counted
WINDOW earlier AS (PARTITION BY cano ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    last_three AS (PARTITION BY cano ORDER BY turn ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY split = 'public'
