-- Rows overall and per sample of the prepared rows (test ceil(0.2 n), validate
-- ceil(0.3 (n - test)), train the rest) and the 22 columns of the split rows.
WITH counts AS (SELECT COUNT(*) AS n FROM prepared_rows),
sizes AS (
    SELECT n, CAST(ceil(0.2 * n) AS BIGINT) AS n_test FROM counts
),
parts AS (
    SELECT n, n_test, CAST(ceil(0.3 * (n - n_test)) AS BIGINT) AS n_validate FROM sizes
)
SELECT 'all' AS scope, n AS rows, 22 AS columns FROM parts
UNION ALL SELECT 'train', n - n_test - n_validate, 22 FROM parts
UNION ALL SELECT 'validate', n_validate, 22 FROM parts
UNION ALL SELECT 'test', n_test, 22 FROM parts
