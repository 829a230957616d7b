WITH versions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
    UNION ALL BY NAME
    SELECT 'feed' AS split, 2 AS part, * FROM txn_feed
)
SELECT txkey, locdt, loctm, chid, cano, mchno, acqic, etymd, mcc, stocn, scity, stscd, hcefg, csmcu,
    ecfg, flg_3dsmk, insfg, bnsfg, iterm, conam, flam1, csmam, label, split AS origin, delivery_id,
    CASE WHEN part < 2 THEN 'kept' WHEN min(part) OVER (PARTITION BY txkey) < 2 THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY txkey ORDER BY part DESC, row_ord DESC, received_at DESC, delivery_id DESC) = 1
