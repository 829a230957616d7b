SELECT count(*) AS n_rows, count(*) FILTER (is_seen) AS n_rows_seen, avg(is_seen::INT) AS row_share,
    count(DISTINCT cano) AS n_cards, count(DISTINCT cano) FILTER (is_seen) AS n_cards_seen
FROM (SELECT cano, cano IN (SELECT cano FROM txn_labelled) AS is_seen FROM txn_unlabelled)
