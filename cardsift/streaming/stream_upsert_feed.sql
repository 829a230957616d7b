SELECT txkey, locdt, loctm, chid, cano, mchno, acqic, etymd, mcc, stocn, scity, stscd, hcefg, csmcu,
    ecfg, flg_3dsmk, insfg, bnsfg, iterm, conam, flam1, csmam, label, delivery_id, received_at,
    min(received_at) OVER (PARTITION BY txkey) AS first_received_at
FROM txn_feed
QUALIFY row_number() OVER (PARTITION BY txkey ORDER BY received_at DESC, delivery_id DESC) = 1
