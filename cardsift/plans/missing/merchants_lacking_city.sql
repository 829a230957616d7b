SELECT row_ord, txkey, mchno, acqic, stocn, scity
FROM txn_labelled
WHERE mchno IN (SELECT mchno FROM txn_labelled WHERE scity IS NULL)
