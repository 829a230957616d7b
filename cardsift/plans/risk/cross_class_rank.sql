WITH ranked AS (
    SELECT label, mcc, row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, mcc) - 1 AS place, count(*) AS n
    FROM txn_labelled
    WHERE mcc IS NOT NULL
    GROUP BY label, mcc
)
SELECT own.label, own.mcc, own.place AS own_rank, own.n AS own_rows, other.place AS other_rank,
    coalesce(other.n, 0) AS other_rows
FROM ranked AS own LEFT JOIN ranked AS other ON own.mcc = other.mcc AND own.label <> other.label
WHERE own.place < 10
