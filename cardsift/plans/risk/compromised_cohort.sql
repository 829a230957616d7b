WITH cohort AS (
    SELECT unnest(['cohort', if(label = 1, 'fraud', 'normal')]) AS series, cano, locdt,
        (loctm // 10000)::BIGINT * 3600 + loctm // 100 % 100 * 60 + loctm % 100 AS t
    FROM txn_labelled
    WHERE cano IN (SELECT cano FROM txn_labelled WHERE label = 1)
), bucketed AS (
    SELECT series, cano, count(*) OVER own AS total, locdt AS day,
        least(47, coalesce(48 * (t - min(t) OVER own) // nullif(max(t) OVER own - min(t) OVER own, 0), 0))::INT AS time
    FROM cohort
    WINDOW own AS (PARTITION BY series)
)
SELECT series, axis, bucket, count(*) AS n_rows, count(DISTINCT cano) AS n_cards, count(*) / total AS share
FROM bucketed UNPIVOT (bucket FOR axis IN (day, time))
GROUP BY series, axis, bucket, total
