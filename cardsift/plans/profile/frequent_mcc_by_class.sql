SELECT label, mcc, count(*) AS n_rows
FROM (SELECT *, count(*) OVER () AS n FROM txn_labelled)
WHERE mcc IS NOT NULL
GROUP BY label, mcc, n
HAVING count(*) > if(label = 0, least(100000, n / 10), least(370, 370 * n / 1000000))
