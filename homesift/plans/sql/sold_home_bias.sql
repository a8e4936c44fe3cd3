homes AS (
    SELECT DISTINCT id, id IN (SELECT record_id FROM prepared) AS used, bathroomcnt, bedroomcnt,
        calculatedfinishedsquarefeet AS sq_ft, coalesce(fireplacecnt, 0) AS fireplacecnt,
        coalesce(garagecarcnt, 0) AS garagecarcnt, coalesce(garagetotalsqft, 0) AS garagetotalsqft,
        coalesce(hashottuborspa, 0) AS hashottuborspa, latitude / 1000000.0 AS latitude,
        longitude / 1000000.0 AS longitude, coalesce(poolcnt, 0) AS poolcnt, structuretaxvaluedollarcnt,
        taxvaluedollarcnt, CAST(2017 - trunc(yearbuilt) AS DOUBLE) AS age,
        taxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS taxval_sqft
    FROM parcels JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE propertylandusedesc = 'Single Family Residential'
),
features AS (UNPIVOT homes ON COLUMNS(* EXCLUDE (id, used)) INTO NAME feature VALUE v),
shares AS (
    SELECT *,
        count(*) FILTER (used) OVER upto / nullif(count(*) FILTER (used) OVER whole, 0) AS share_used,
        count(*) FILTER (NOT used) OVER upto / nullif(count(*) FILTER (NOT used) OVER whole, 0) AS share_other
    FROM features
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY v)
),
distances AS (
    SELECT feature, count(*) FILTER (used) AS n_used, count(*) FILTER (NOT used) AS n_other,
        avg(v) FILTER (used) AS mean_used, avg(v) FILTER (NOT used) AS mean_other,
        max(abs(share_used - share_other)) AS d_stat
    FROM shares GROUP BY feature
)
SELECT feature AS "column", n_used, n_other, mean_used, mean_other, d_stat,
    d_stat > 1.3581 * sqrt((n_used + n_other) / (n_used * n_other)) AS reject
FROM distances
