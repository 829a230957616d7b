WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), ids AS (
    SELECT unnest([split, 'all']) AS scope, column_name, value
    FROM transactions UNPIVOT (value FOR column_name IN (txkey, chid, cano, mchno, acqic))
), wanted AS (
    SELECT scope, unnest(['txkey', 'chid', 'cano', 'mchno', 'acqic']) AS column_name
    FROM (VALUES ('train'), ('public'), ('all')) AS scopes(scope)
)
SELECT scope, column_name, count(value) AS n_known, count(DISTINCT value) AS n_distinct
FROM wanted LEFT JOIN ids USING (scope, column_name)
GROUP BY ALL
