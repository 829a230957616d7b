WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), counts AS (
    SELECT mcc, count(*) AS n_rows, count(label) AS labelled, count(*) FILTER (label = 1) AS frauds,
        frauds * 10000 // nullif(labelled, 0) AS whole, frauds * 10000 % nullif(labelled, 0) AS rest
    FROM transactions
    WHERE mcc IS NOT NULL
    GROUP BY mcc
)
SELECT mcc, n_rows, labelled, frauds, (whole + (2 * rest + whole % 2 > labelled)::INT) / 10000 AS fraud_rate
FROM counts
WHERE n_rows > (SELECT least(100000, count(*) / 10) FROM transactions)
