WITH lines AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        starts_with(file_name, 'training') AS is_labelled,
        list_transform(string_split(line_text, ','), lambda cell: nullif(cell, '')) AS f
    FROM txn_csv_lines
), judged AS (
    SELECT *, CASE
        WHEN line_text = '' OR starts_with(line_text, 'txkey,') THEN 'skipped'
        WHEN len(f) <> if(is_labelled, 23, 22) THEN 'wrong_width'
        WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL OR f[5] IS NULL THEN 'missing_needed'
        WHEN len(list_filter(f[2:3] || f[8:19] || f[23:23], lambda cell: cell IS NOT NULL AND (
                NOT regexp_full_match(cell, '-?[0-9]+(\.0+)?') OR try_cast(split_part(cell, '.', 1) AS INT) IS NULL
            ))) > 0 THEN 'bad_number'
        WHEN len(list_filter(f[20:22], lambda cell: NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'))) > 0
            THEN 'bad_number'
        ELSE 'good' END AS outcome
    FROM lines
), good AS (
    SELECT *, list_transform(f, lambda cell: try_cast(split_part(cell, '.', 1) AS INT)) AS whole
    FROM judged
    WHERE outcome = 'good'
)
SELECT file_name, line_no, if(is_labelled, 'train', 'public') AS split,
    f[1] AS txkey, whole[2] AS locdt, whole[3] AS loctm, f[4] AS chid, f[5] AS cano, f[6] AS mchno, f[7] AS acqic,
    whole[8] AS etymd, whole[9] AS mcc, whole[10] AS stocn, whole[11] AS scity, whole[12] AS stscd,
    whole[13] AS hcefg, whole[14] AS csmcu, whole[15] AS ecfg, whole[16] AS flg_3dsmk, whole[17] AS insfg,
    whole[18] AS bnsfg, whole[19] AS iterm,
    try_cast(f[20] AS DOUBLE) AS conam, try_cast(f[21] AS DOUBLE) AS flam1, try_cast(f[22] AS DOUBLE) AS csmam,
    nullif(whole[23], -1) AS label
FROM good
