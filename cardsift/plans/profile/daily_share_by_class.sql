WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT label, locdt, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share,
    (locdt - (SELECT min(locdt) FROM transactions)) % 7 = 0 AS week_marker
FROM txn_labelled
GROUP BY label, locdt
