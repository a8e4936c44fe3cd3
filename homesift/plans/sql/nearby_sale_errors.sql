-- Every row against every earlier sale; fine for small tables only.
dated AS (
    SELECT p.*, s.transactiondate
    FROM prepared_rows AS p
    JOIN (SELECT DISTINCT id, transactiondate FROM parcel_txns) AS s ON s.id = p.sale_id
),
sales AS (
    SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY record_id) = 1
),
pairs AS (
    SELECT d.record_id, d.sale_id, s.sale_id AS other, s.logerror,
        CAST(round(2 * 6371000 * asin(sqrt(
            power(sin(radians(s.latitude - d.latitude) / 2), 2)
            + cos(radians(d.latitude)) * cos(radians(s.latitude)) * power(sin(radians(s.longitude - d.longitude) / 2), 2)
        ))) AS BIGINT) AS metres
    FROM dated AS d JOIN sales AS s ON s.transactiondate < d.transactiondate
),
nearest AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY record_id, sale_id ORDER BY metres, other) <= 10
)
SELECT d.record_id, d.sale_id, d.transactiondate, CAST(count(n.other) AS INTEGER) AS n_neighbors,
    avg(n.logerror) AS mean_neighbor_logerror, max(n.metres) AS farthest_m
FROM dated AS d LEFT JOIN nearest AS n USING (record_id, sale_id)
GROUP BY d.record_id, d.sale_id, d.transactiondate
