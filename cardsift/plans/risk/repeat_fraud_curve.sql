WITH dated AS (
    SELECT locdt - min(locdt) OVER (PARTITION BY cano) AS day_offset
    FROM txn_labelled
    WHERE label = 1
    QUALIFY count(*) OVER (PARTITION BY cano) > 1
)
SELECT day_offset, count(*) AS frauds, count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER (ORDER BY day_offset) / sum(count(*)) OVER () AS cumulative_share
FROM dated
GROUP BY day_offset
