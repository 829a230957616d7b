WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), kept_cities AS (
    SELECT scity
    FROM txn_labelled
    WHERE stocn = 0 AND scity IS NOT NULL
    GROUP BY scity
    QUALIFY 10 * sum(sum(label)) OVER (ORDER BY sum(label) DESC, scity)
        < 9 * (SELECT sum(label) FROM txn_labelled WHERE stocn = 0)
)
SELECT split, row_ord, stocn, scity,
    if(count(stocn) OVER (PARTITION BY stocn) > least(10000, count(*) OVER () / 100), stocn, -1) AS new_stocn,
    if(stocn IS DISTINCT FROM 0 OR scity IN (SELECT scity FROM kept_cities), scity, -1) AS new_scity
FROM transactions
