WITH counts AS (
    SELECT hcefg, count(*) AS n_rows, count(*) FILTER (csmcu IS NULL) AS n_missing,
        count(*) FILTER (csmcu IS NULL AND label = 0) AS n_missing_normal,
        count(*) FILTER (csmcu IS NULL AND label = 1) AS n_missing_fraud
    FROM txn_labelled
    WHERE hcefg IS NOT NULL
    GROUP BY hcefg
)
SELECT *, n_rows / sum(n_rows) OVER () AS share_overall,
    n_missing / nullif(sum(n_missing) OVER (), 0) AS share_when_missing
FROM counts
