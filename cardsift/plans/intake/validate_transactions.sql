WITH transactions AS (
    SELECT 'train' AS split, 0 AS part, * FROM txn_labelled
    UNION ALL BY NAME
    SELECT 'public' AS split, 1 AS part, * FROM txn_unlabelled
), checked AS (
    SELECT split, row_ord,
        row_number() OVER (PARTITION BY txkey ORDER BY part, row_ord) > 1 AS repeated_txkey,
        loctm // 10000 > 23 OR loctm // 100 % 100 > 59 OR loctm % 100 > 59 AS bad_clock,
        len(list_filter([txkey, chid, cano, mchno, acqic], lambda id: regexp_full_match(id, '[0-9a-f]{64}'))) < 5
            AS bad_id,
        NOT coalesce(conam >= 0 AND flam1 >= 0 AND csmam >= 0, false) AS bad_amount,
        flg_3dsmk = 1 AND ecfg = 0 AS secure_not_online
    FROM transactions
), results AS (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (split, row_ord)) INTO NAME check_name VALUE failed
), wanted AS (
    SELECT split, unnest(['repeated_txkey', 'bad_clock', 'bad_id', 'bad_amount', 'secure_not_online']) AS check_name
    FROM (VALUES ('train'), ('public')) AS splits(split)
)
SELECT split, check_name, count(row_ord) AS n_rows, count(*) FILTER (failed) AS n_failed,
    min(row_ord) FILTER (failed) AS first_row_ord
FROM wanted LEFT JOIN results USING (split, check_name)
GROUP BY ALL
