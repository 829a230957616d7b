WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), measured AS (
    SELECT 'log_domestic' AS subset, log10(conam + 1) AS value FROM transactions WHERE csmcu = 70 AND conam >= 0
    UNION ALL
    SELECT 'log_unknown', log10(conam + 1) FROM transactions WHERE coalesce(csmcu, -1) = -1 AND conam >= 0
    UNION ALL
    SELECT 'over_million', conam FROM transactions WHERE conam > 1000000
), ranges AS (
    SELECT subset, min(value) AS low, max(value) AS high, if(low = high, 1, 10) AS n_bins
    FROM measured
    GROUP BY subset
), bins AS (
    SELECT subset, bin::INT AS bin, bin = n_bins - 1 AS is_last, low + bin * (high - low) / n_bins AS lower_edge,
        low + (bin + 1) * (high - low) / n_bins AS upper_edge
    FROM (SELECT *, unnest(range(n_bins)) AS bin FROM ranges)
)
SELECT subset, bin, lower_edge, upper_edge,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR is_last)) AS n_rows
FROM bins JOIN measured USING (subset)
GROUP BY ALL
