WITH counts AS (
    SELECT column_name, label, coalesce(value, -1) AS code, count(value) AS n_known, count(*) AS n_filled
    FROM txn_labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (etymd, mcc, stocn, scity, stscd, hcefg, csmcu))
    GROUP BY ALL
)
SELECT *, n_known / nullif(sum(n_known) OVER class, 0) AS share_known,
    n_filled / sum(n_filled) OVER class AS share_filled
FROM counts
WINDOW class AS (PARTITION BY column_name, label)
