SELECT cano, count(*) AS n_rows, count(*) - count(stocn) AS n_missing, n_missing / n_rows AS missing_ratio
FROM txn_labelled
GROUP BY cano
HAVING n_rows > 1 AND n_missing > 0
