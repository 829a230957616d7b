WITH versions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
    UNION ALL BY NAME
    SELECT 'feed' AS split, 2 AS part, * FROM txn_feed
), histories AS (
    SELECT with_feed, txkey, cano, locdt, loctm
    FROM (SELECT *, unnest([false, true]) AS with_feed FROM versions)
    WHERE with_feed OR part < 2
    QUALIFY row_number() OVER (
        PARTITION BY with_feed, txkey ORDER BY part DESC, row_ord DESC, received_at DESC, delivery_id DESC
    ) = 1
), gaps AS (
    SELECT *, coalesce(locdt - lag(locdt) OVER (PARTITION BY with_feed, cano ORDER BY locdt, loctm, txkey), -1) AS gap
    FROM histories
)
SELECT txkey, now.cano, now.locdt, was.gap AS old_gap, now.gap AS new_gap
FROM (FROM gaps WHERE with_feed) AS now LEFT JOIN (FROM gaps WHERE NOT with_feed) AS was USING (txkey)
WHERE was.gap IS DISTINCT FROM now.gap
