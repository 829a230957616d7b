WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), marked AS (
    SELECT label, ecfg, ecfg + flg_3dsmk AS ecfg_3dsmk,
        row_number() OVER (PARTITION BY cano ORDER BY locdt, loctm, part, row_ord) = 1 AS is_first
    FROM transactions
)
SELECT scheme, channel, count(*) AS labelled, count(*) FILTER (label = 1) AS frauds, avg(label) AS fraud_rate,
    count(*) FILTER (label = 1 AND is_first) AS first_txn_frauds
FROM marked UNPIVOT (channel FOR scheme IN (ecfg, ecfg_3dsmk))
WHERE label IS NOT NULL
GROUP BY ALL
