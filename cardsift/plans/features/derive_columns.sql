WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
)
SELECT split, row_ord, txkey, locdt % 7 AS weekday,
    loctm // 10000 AS h_loctm, loctm // 100 % 100 AS m_loctm, loctm % 100 AS s_loctm,
    h_loctm + m_loctm / 60 + s_loctm / 3600 AS hrs_loctm, 60 * h_loctm + m_loctm + s_loctm / 60 AS mins_loctm,
    ecfg + flg_3dsmk AS ecfg_3dsmk, CASE WHEN conam >= 0 THEN log10(conam + 1) END AS log_conam
FROM transactions
