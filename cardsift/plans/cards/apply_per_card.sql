WITH transactions AS (
    SELECT cano, locdt, mchno FROM txn_labelled
    UNION ALL
    SELECT cano, locdt, mchno FROM txn_unlabelled
)
SELECT DISTINCT cano, locdt, locdt - min(locdt) OVER (PARTITION BY cano) AS day_offset,
    count(*) OVER (PARTITION BY cano, locdt) AS n_rows,
    count(DISTINCT mchno) OVER (PARTITION BY cano ORDER BY locdt) AS merchants_so_far
FROM transactions
