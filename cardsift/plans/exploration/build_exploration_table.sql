WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), filled AS (
    SELECT split, row_ord, label, row_number() OVER (ORDER BY part DESC, row_ord) AS turn,
        coalesce(COLUMNS(* EXCLUDE (split, part, row_ord, label)), '-1')
    FROM transactions
), merged AS (
    SELECT * REPLACE (first(chid) OVER (PARTITION BY cano ORDER BY turn) AS chid) FROM filled
), firsts AS (
    SELECT *, min(turn) OVER (PARTITION BY chid) AS first_chid, min(turn) OVER (PARTITION BY cano) AS first_cano,
        min(turn) OVER (PARTITION BY mchno) AS first_mchno, min(turn) OVER (PARTITION BY acqic) AS first_acqic
    FROM merged
), coded AS (
    SELECT *,
        dense_rank() OVER (ORDER BY first_chid) - 1 AS chid_code,
        dense_rank() OVER (ORDER BY first_cano) - 1 AS cano_code,
        dense_rank() OVER (ORDER BY first_mchno) - 1 AS mchno_code,
        dense_rank() OVER (ORDER BY first_acqic) - 1 AS acqic_code
    FROM firsts
)
SELECT split, row_ord, txkey, locdt, loctm, chid_code AS chid, cano_code AS cano, mchno_code AS mchno,
    acqic_code AS acqic, etymd, mcc, stocn, scity, stscd, hcefg, csmcu,
    ecfg, flg_3dsmk, insfg, bnsfg, iterm, conam, flam1, csmam, label,
    locdt % 7 AS weekday, loctm // 10000 AS h_loctm, loctm // 100 % 100 AS m_loctm, loctm % 100 AS s_loctm,
    60 * h_loctm + m_loctm + s_loctm / 60 AS mins_loctm,
    count(DISTINCT cano_code) OVER (PARTITION BY chid_code) AS cards
FROM coded
