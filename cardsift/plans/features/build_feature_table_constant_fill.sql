WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), sentinels AS (
    SELECT field, acqic, -(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, acqic))::INT AS sentinel
    FROM transactions UNPIVOT INCLUDE NULLS (code FOR field IN (hcefg, csmcu))
    WHERE code IS NULL AND acqic IS NOT NULL
    GROUP BY field, acqic
    HAVING count(*) > (SELECT least(1000, count(*) / 1000) FROM transactions)
), filled AS (
    SELECT row_number() OVER (ORDER BY part, row_ord) AS turn, t.* REPLACE (
        coalesce(stscd, -1) AS stscd, coalesce(mcc, -1) AS mcc, coalesce(etymd, -1) AS etymd,
        coalesce(scity, -1) AS scity, coalesce(stocn, -1) AS stocn,
        coalesce(hcefg, form.sentinel, (SELECT min(sentinel) FROM sentinels WHERE field = 'hcefg'), -1) AS hcefg,
        coalesce(csmcu, currency.sentinel, (SELECT min(sentinel) FROM sentinels WHERE field = 'csmcu'), -1) AS csmcu
    )
    FROM transactions AS t
    LEFT JOIN sentinels AS form ON form.field = 'hcefg' AND form.acqic = t.acqic
    LEFT JOIN sentinels AS currency ON currency.field = 'csmcu' AND currency.acqic = t.acqic
), firsts AS (
    SELECT *, min(turn) OVER (PARTITION BY chid) AS first_chid, min(turn) OVER (PARTITION BY cano) AS first_cano,
        min(turn) OVER (PARTITION BY mchno) AS first_mchno, min(turn) OVER (PARTITION BY acqic) AS first_acqic
    FROM filled
), coded AS (
    SELECT *,
        dense_rank() OVER (ORDER BY first_chid) - 1 AS chid_code,
        dense_rank() OVER (ORDER BY first_cano) - 1 AS cano_code,
        dense_rank() OVER (ORDER BY first_mchno) - 1 AS mchno_code,
        dense_rank() OVER (ORDER BY first_acqic) - 1 AS acqic_code
    FROM firsts
), kept_cities AS (
    SELECT scity
    FROM filled
    WHERE stocn = 0 AND label IS NOT NULL
    GROUP BY scity
    QUALIFY 10 * sum(sum(label)) OVER (ORDER BY sum(label) DESC, scity) < 9 * sum(sum(label)) OVER ()
)
SELECT split, row_ord, txkey, locdt, loctm, first(chid_code) OVER (PARTITION BY cano_code ORDER BY turn) AS chid,
    cano_code AS cano, mchno_code AS mchno, acqic_code AS acqic, etymd, mcc, stocn, scity, stscd, hcefg, csmcu,
    ecfg, flg_3dsmk, insfg, bnsfg, iterm, conam, flam1, csmam, label,
    locdt % 7 AS weekday, loctm // 10000 AS h_loctm, loctm // 100 % 100 AS m_loctm, loctm % 100 AS s_loctm,
    h_loctm + m_loctm / 60 + s_loctm / 3600 AS hrs_loctm,
    coalesce(locdt - lag(locdt) OVER (PARTITION BY cano_code ORDER BY locdt, loctm, turn), -1) AS diff_locdt,
    ecfg + flg_3dsmk AS ecfg_3dsmk,
    if(count(*) OVER (PARTITION BY stocn) > least(10000, count(*) OVER () / 100), stocn, -1) AS new_stocn,
    if(stocn <> 0 OR scity IN (SELECT scity FROM kept_cities), scity, -1) AS new_scity
FROM coded
