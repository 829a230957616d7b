WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), eligible AS (
    SELECT scity
    FROM transactions
    WHERE scity IS NOT NULL
    GROUP BY scity
    QUALIFY 10 * sum(count(*)) OVER (ORDER BY count(*) DESC, scity) <= 9 * sum(count(*)) OVER ()
), numbers AS (
    SELECT split, row_ord, scity,
        CASE WHEN scity IS NULL THEN 'fill' WHEN scity IN (SELECT scity FROM eligible) THEN 'fit' END AS frame,
        COLUMNS(* EXCLUDE (split, part, row_ord, txkey, chid, cano, mchno, acqic, scity, label))::DOUBLE
    FROM transactions
), encoded AS (
    SELECT split, row_ord, frame, scity, field, CASE
        WHEN value IS NULL THEN -2
        WHEN field IN (SELECT column_name FROM field_dictionary WHERE data_format = '類別型')
            THEN count(*) OVER (PARTITION BY field, value) / count(value) OVER (PARTITION BY field)
        ELSE value END AS x
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (split, row_ord, scity, frame))))
), scales AS (
    SELECT field, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM encoded
    WHERE frame = 'fit'
    GROUP BY field
), scaled AS (
    SELECT split, row_ord, frame, scity, field, (x - mean) / deviation AS z
    FROM encoded JOIN scales USING (field)
    WHERE frame IS NOT NULL
)
SELECT * FROM scaled PIVOT (first(z) FOR field IN (
    'locdt', 'loctm', 'etymd', 'mcc', 'stocn', 'stscd', 'hcefg', 'csmcu',
    'ecfg', 'flg_3dsmk', 'insfg', 'bnsfg', 'iterm', 'conam', 'flam1', 'csmam'
))
