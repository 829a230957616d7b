WITH RECURSIVE transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), uses AS (
    SELECT chid, cano, min([part, row_ord]) AS first_seen FROM transactions WHERE chid IS NOT NULL GROUP BY ALL
), links AS (
    SELECT DISTINCT a.chid, b.chid AS member FROM uses AS a JOIN uses AS b USING (cano)
), reachable(chid, member) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.chid, links.member FROM reachable JOIN links ON reachable.member = links.chid
)
SELECT reachable.chid, arg_min(member, first_seen) AS group_chid, count(DISTINCT member) AS group_holders,
    count(DISTINCT cano) AS group_cards
FROM reachable JOIN uses ON member = uses.chid
GROUP BY reachable.chid
