WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), sentinels AS (
    SELECT field, acqic, -(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, acqic))::INT AS sentinel
    FROM txn_labelled UNPIVOT INCLUDE NULLS (code FOR field IN (hcefg, csmcu))
    WHERE code IS NULL AND acqic IS NOT NULL
    GROUP BY field, acqic
    HAVING count(*) > (SELECT least(1000, count(*) / 1000) FROM txn_labelled)
)
SELECT split, row_ord, t.acqic,
    coalesce(hcefg, form.sentinel, (SELECT min(sentinel) FROM sentinels WHERE field = 'hcefg'), -1) AS hcefg,
    coalesce(csmcu, currency.sentinel, (SELECT min(sentinel) FROM sentinels WHERE field = 'csmcu'), -1) AS csmcu
FROM transactions AS t
LEFT JOIN sentinels AS form ON form.field = 'hcefg' AND form.acqic = t.acqic
LEFT JOIN sentinels AS currency ON currency.field = 'csmcu' AND currency.acqic = t.acqic
