WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), encoded AS (
    SELECT split, row_ord, field, CASE
        WHEN code IS NOT NULL AND field IN (SELECT column_name FROM field_dictionary WHERE data_format = '類別型')
            THEN count(*) OVER (PARTITION BY field, code) / count(code) OVER (PARTITION BY field)
        ELSE code END AS value
    FROM transactions UNPIVOT INCLUDE NULLS (
        code FOR field IN (etymd, mcc, stocn, scity, stscd, hcefg, csmcu, ecfg, flg_3dsmk, insfg, bnsfg)
    )
)
SELECT * FROM encoded PIVOT (first(value) FOR field IN (
    'etymd', 'mcc', 'stocn', 'scity', 'stscd', 'hcefg', 'csmcu', 'ecfg', 'flg_3dsmk', 'insfg', 'bnsfg'
))
