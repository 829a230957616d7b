SELECT *
FROM txn_labelled
WHERE cano = (SELECT cano FROM txn_labelled WHERE stocn IS NULL GROUP BY cano ORDER BY count(*) DESC, cano LIMIT 1)
