WITH gaps AS (
    SELECT 'csmcu_by_acqic' AS topic, acqic AS entity FROM txn_labelled WHERE csmcu IS NULL
    UNION ALL SELECT 'hcefg_by_acqic', acqic FROM txn_labelled WHERE hcefg IS NULL
    UNION ALL SELECT 'scity_by_acqic', acqic FROM txn_labelled WHERE scity IS NULL
    UNION ALL SELECT 'domestic_scity_by_acqic', acqic FROM txn_labelled WHERE scity IS NULL AND stocn = 0
    UNION ALL SELECT 'stocn_by_cano', cano FROM txn_labelled WHERE stocn IS NULL
)
SELECT topic, entity, count(*) AS n_missing,
    row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, entity) AS place,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM gaps
WHERE entity IS NOT NULL
GROUP BY topic, entity
