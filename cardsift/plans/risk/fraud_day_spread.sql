SELECT cano, count(*) AS frauds, min(locdt) AS first_day, max(locdt) AS last_day,
    quantile_cont(locdt, 0.25) AS q1, quantile_cont(locdt, 0.75) AS q3, q3 - q1 AS iqr
FROM txn_labelled
WHERE label = 1
GROUP BY cano
