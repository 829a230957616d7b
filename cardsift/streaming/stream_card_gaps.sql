SELECT row_ord, cano, locdt,
    coalesce(locdt - lag(locdt) OVER (PARTITION BY cano ORDER BY locdt, loctm, row_ord), -1) AS diff_locdt
FROM txn_labelled
