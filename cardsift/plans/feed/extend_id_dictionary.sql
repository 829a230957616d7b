WITH versions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
    UNION ALL BY NAME
    SELECT 'feed' AS split, 2 AS part, * FROM txn_feed
), seen AS (
    SELECT column_name, id_value, min([part, coalesce(row_ord, delivery_id)]) AS first_seen
    FROM versions UNPIVOT INCLUDE NULLS (id_value FOR column_name IN (chid, cano, mchno, acqic))
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first_seen) - 1 AS code, id_value,
    first_seen[1] = 2 AS is_new
FROM seen
