SELECT cano, (row_number() OVER (ORDER BY cano))::INT AS place, list(locdt ORDER BY row_ord) AS fraud_days
FROM txn_labelled
WHERE label = 1
GROUP BY cano
QUALIFY place <= 10
