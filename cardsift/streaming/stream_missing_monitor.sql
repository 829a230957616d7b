SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, acqic, count(*) AS n_deliveries,
    count(*) - count(etymd) AS missing_etymd, count(*) - count(mcc) AS missing_mcc,
    count(*) - count(stocn) AS missing_stocn, count(*) - count(scity) AS missing_scity,
    count(*) - count(hcefg) AS missing_hcefg, count(*) - count(csmcu) AS missing_csmcu
FROM (SELECT DISTINCT * FROM txn_feed)
WHERE acqic IS NOT NULL
GROUP BY ALL
