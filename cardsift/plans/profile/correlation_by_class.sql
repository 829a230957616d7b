WITH features AS (
    SELECT row_ord, label, (locdt % 7)::DOUBLE AS weekday,
        (loctm // 10000 * 3600 + loctm // 100 % 100 * 60 + loctm % 100) / 60 AS mins_loctm,
        csmam, conam, flam1, iterm::DOUBLE AS iterm
    FROM txn_labelled
), cells AS (
    FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (weekday, mins_loctm, csmam, conam, flam1, iterm))
), pairs AS (
    SELECT a.label, a.feature AS feature_a, b.feature AS feature_b,
        a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells AS a JOIN cells AS b USING (row_ord)
)
SELECT label, feature_a, feature_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
