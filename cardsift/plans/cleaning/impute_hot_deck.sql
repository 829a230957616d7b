WITH located AS (
    SELECT row_ord, csmcu, conam, csmam FROM txn_labelled WHERE conam IS NOT NULL AND csmam IS NOT NULL
), nearest AS (
    SELECT gap.row_ord, min({
        'cost': (gap.conam - donor.conam) * (gap.conam - donor.conam)
            + (gap.csmam - donor.csmam) * (gap.csmam - donor.csmam),
        'id': donor.row_ord,
        'code': donor.csmcu
    }) AS best
    FROM located AS gap JOIN located AS donor ON gap.csmcu IS NULL AND donor.csmcu IS NOT NULL
    GROUP BY gap.row_ord
)
SELECT row_ord, coalesce(csmcu, best.code) AS csmcu, best.id AS donor_row_ord, sqrt(best.cost) AS distance
FROM txn_labelled LEFT JOIN nearest USING (row_ord)
