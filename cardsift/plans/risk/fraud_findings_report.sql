WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), marked AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY stocn) AS country_rows,
        coalesce(locdt - lag(locdt) OVER (PARTITION BY cano ORDER BY locdt, loctm, part, row_ord), -1) AS gap
    FROM transactions
), thresholds AS (
    SELECT unnest(range(9000, 39000, 1000)) AS item
), members AS (
    SELECT 'gap' AS section, gap AS item, label FROM marked
    UNION ALL SELECT 'channel', ecfg + flg_3dsmk, label FROM marked
    UNION ALL SELECT 'channel', unnest([0, 1, 2]), NULL
    UNION ALL
    SELECT 'rare_countries', item, label
    FROM thresholds LEFT JOIN marked ON stocn IS NOT NULL AND country_rows < least(item, item * n // 1000000)
    UNION ALL SELECT 'foreign_instalment', 1, label FROM marked WHERE stocn <> 0 AND insfg = 1
    UNION ALL SELECT 'foreign_reward', 1, label FROM marked WHERE stocn <> 0 AND bnsfg = 1
    UNION ALL SELECT unnest(['foreign_instalment', 'foreign_reward']), 1, NULL
)
SELECT section, item::INT AS item, count(label) AS labelled, count(*) FILTER (label = 1) AS frauds,
    frauds / nullif(labelled, 0) AS fraud_rate,
    frauds / (SELECT nullif(sum(label), 0) FROM txn_labelled) AS fraud_share
FROM members
GROUP BY section, item
HAVING section <> 'gap' OR frauds > 0
