WITH parts AS (
    SELECT label, loctm // 10000 AS h_loctm, loctm // 100 % 100 AS m_loctm, loctm % 100 AS s_loctm,
        3600 * h_loctm::BIGINT + 60 * m_loctm + s_loctm AS mins_loctm
    FROM txn_labelled
), measured AS (
    UNPIVOT parts ON COLUMNS(* EXCLUDE (label)) INTO NAME measure VALUE value
), ranges AS (
    SELECT measure, label, min(value) AS low, max(value) AS high, if(measure = 'mins_loctm', 60, 1) AS unit,
        CASE WHEN low = high THEN 1 WHEN measure IN ('m_loctm', 's_loctm') THEN 60 ELSE 24 END AS n_bins
    FROM measured
    GROUP BY measure, label
), counts AS (
    SELECT measure, label, least(n_bins - 1, (value - low) * n_bins // nullif(high - low, 0)) AS bin, count(*) AS n
    FROM measured JOIN ranges USING (measure, label)
    GROUP BY ALL
)
SELECT measure, label, bin::INT AS bin, (low + bin * (high - low) / n_bins) / unit AS lower_edge,
    (low + (bin + 1) * (high - low) / n_bins) / unit AS upper_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(n_bins)) AS bin FROM ranges) LEFT JOIN counts USING (measure, label, bin)
