SELECT *
FROM txn_labelled
WHERE acqic = (
    SELECT acqic
    FROM txn_labelled
    WHERE stocn = 0 AND scity IS NULL AND acqic IS NOT NULL
    GROUP BY acqic
    ORDER BY count(*) DESC, acqic
    LIMIT 1
)
