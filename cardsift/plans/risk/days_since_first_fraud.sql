SELECT row_ord, cano, locdt, count(*) OVER card AS card_frauds, locdt - min(locdt) OVER card AS day_offset
FROM txn_labelled
WHERE label = 1
WINDOW card AS (PARTITION BY cano)
QUALIFY card_frauds > 1
