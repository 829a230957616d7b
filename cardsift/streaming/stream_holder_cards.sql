WITH cards AS (
    SELECT chid, cano, min([locdt, loctm]) AS first_use, max(locdt) AS last_day
    FROM txn_feed
    WHERE chid IS NOT NULL
    GROUP BY ALL
)
SELECT chid, count(*) AS cards, min(first_use[1]) AS first_day, max(last_day) AS last_day,
    first(cano ORDER BY first_use DESC, cano) AS newest_cano,
    first(first_use[1] ORDER BY first_use DESC, cano) AS newest_card_day
FROM cards
GROUP BY chid
