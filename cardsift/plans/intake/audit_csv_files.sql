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
)
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (outcome = 'missing_needed') AS n_missing_needed,
    count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
    count(*) FILTER (outcome = 'good') AS n_good
FROM judged
GROUP BY file_name
