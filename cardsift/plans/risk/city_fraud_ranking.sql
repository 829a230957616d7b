WITH cities AS (
    SELECT scity, count(*) AS labelled, count(*) FILTER (label = 1) AS frauds, sum(sum(label)) OVER () AS total
    FROM txn_labelled
    WHERE stocn = 0
    GROUP BY scity
)
SELECT scity, labelled, frauds, (row_number() OVER ranked)::INT AS place,
    sum(frauds) OVER ranked / nullif(total, 0) AS cumulative_share, 10 * sum(frauds) OVER ranked < 9 * total AS is_kept
FROM cities
WHERE scity IS NOT NULL
WINDOW ranked AS (ORDER BY frauds DESC, scity)
