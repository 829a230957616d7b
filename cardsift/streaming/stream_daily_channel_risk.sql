WITH newest AS (
    SELECT *
    FROM txn_feed
    QUALIFY row_number() OVER (PARTITION BY txkey ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT locdt, ecfg + flg_3dsmk AS ecfg_3dsmk, count(*) AS n_txns, count(label) AS labelled,
    count(*) FILTER (label = 1) AS frauds, avg(label) AS fraud_rate
FROM newest
GROUP BY ALL
