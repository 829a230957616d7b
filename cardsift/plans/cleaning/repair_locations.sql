WITH transactions AS (
    SELECT 'train' AS split, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, * FROM txn_unlabelled
), with_city AS (
    SELECT *, coalesce(scity, (
        SELECT other.scity
        FROM transactions AS other
        WHERE other.mchno = own.mchno AND other.scity IS NOT NULL AND (own.stocn IS NULL OR other.stocn = own.stocn)
        GROUP BY other.scity
        ORDER BY count(*) DESC, other.scity
        LIMIT 1
    )) AS city
    FROM transactions AS own
), with_country AS (
    SELECT *, coalesce(stocn, (
        SELECT other.stocn
        FROM transactions AS other
        WHERE other.scity = own.city AND other.stocn IS NOT NULL
        GROUP BY other.stocn
        ORDER BY count(*) DESC, other.stocn
        LIMIT 1
    )) AS country
    FROM with_city AS own
)
SELECT split, row_ord, txkey, country AS stocn, city AS scity,
    stocn IS NULL AND country IS NOT NULL AS stocn_filled,
    scity IS NULL AND city IS NOT NULL AS scity_filled
FROM with_country
