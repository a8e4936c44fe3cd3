-- The five prepared rows with the smallest (record_id, sale_id), numbered from 1.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY record_id, sale_id) AS INTEGER) AS position, *
FROM (SELECT * FROM prepared_rows ORDER BY record_id, sale_id LIMIT 5) first_rows
