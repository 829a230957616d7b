SELECT DISTINCT stocn, csmcu, count(*) OVER (PARTITION BY stocn, csmcu) AS n_rows,
    n_rows / count(*) OVER (PARTITION BY stocn) AS share_of_country,
    n_rows / count(*) OVER (PARTITION BY csmcu) AS share_of_currency
FROM txn_labelled
