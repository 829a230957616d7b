WITH rarest AS (
    SELECT csmcu, (row_number() OVER (ORDER BY count(*), csmcu))::INT AS place, count(*) AS n_rows,
        count(*) FILTER (label = 1) AS frauds
    FROM txn_labelled
    WHERE stocn = 126 AND csmcu IS NOT NULL
    GROUP BY csmcu
    QUALIFY place <= 20
)
SELECT *, (sum(frauds) OVER ())::BIGINT AS total_frauds FROM rarest
