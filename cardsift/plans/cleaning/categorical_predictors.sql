SELECT target, column_name
FROM (SELECT unnest(['etymd', 'scity', 'stocn']) AS target, column_name, column_type FROM (DESCRIBE txn_labelled))
WHERE column_type <> 'VARCHAR'
    AND column_name NOT IN (target, 'label', 'row_ord')
    AND column_name IN (SELECT column_name FROM field_dictionary WHERE data_format = '類別型')
