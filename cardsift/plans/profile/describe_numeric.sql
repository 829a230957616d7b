WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), numbers AS (
    UNPIVOT (SELECT COLUMNS(['locdt', 'loctm', 'conam', 'iterm', 'flam1', 'csmam'])::DOUBLE FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS n_known, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT unnest(['locdt', 'loctm', 'conam', 'iterm', 'flam1', 'csmam']) AS column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
