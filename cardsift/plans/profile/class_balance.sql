WITH counts AS (
    SELECT count(*) FILTER (label = 0) AS n_normal, count(*) FILTER (label = 1) AS n_fraud,
        (SELECT count(*) FROM txn_unlabelled) AS n_unlabelled
    FROM txn_labelled
), divided AS (
    SELECT *, n_fraud * 10000 // nullif(n_normal, 0) AS whole, n_fraud * 10000 % nullif(n_normal, 0) AS rest,
        whole + (2 * rest + whole % 2 > n_normal)::INT AS hundredths
    FROM counts
)
SELECT n_normal, n_fraud, n_unlabelled,
    n_fraud / nullif(n_normal, 0) AS fraud_to_normal,
    n_fraud / nullif(n_normal + n_fraud, 0) AS fraud_rate,
    fraud_rate * n_unlabelled AS expected_frauds,
    printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS ratio_text
FROM divided
