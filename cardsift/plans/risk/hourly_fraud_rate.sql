SELECT loctm // 10000 AS h_loctm, count(*) AS labelled, count(*) FILTER (label = 1) AS frauds,
    avg(label) AS fraud_rate, frauds / (SELECT nullif(sum(label), 0) FROM txn_labelled) AS fraud_share
FROM txn_labelled
GROUP BY h_loctm
