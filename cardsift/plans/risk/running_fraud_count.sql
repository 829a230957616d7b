SELECT row_ord, cano, label,
    (1 + sum(label) OVER (PARTITION BY cano ORDER BY locdt, loctm, row_ord))::BIGINT AS stretch
FROM txn_labelled
QUALIFY max(label) OVER (PARTITION BY cano) = 1
