-- Cleaned extract on these tables: ids aside, exact single-family rows, zero-filled columns,
-- the columns that stay at most 5% null, duplicates merged onto the smallest key, no nulls.
SELECT record_id, sale_id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips,
       fireplacecnt, garagecarcnt, garagetotalsqft, hashottuborspa, latitude, longitude, poolcnt,
       yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, taxdelinquencyflag, logerror,
       propertylandusedesc
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, fireplacecnt,
                     garagecarcnt, garagetotalsqft, hashottuborspa, latitude, longitude, poolcnt,
                     yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, taxdelinquencyflag,
                     logerror, propertylandusedesc
        ORDER BY record_id, sale_id) AS copy_number
    FROM (
        SELECT id AS record_id, sale_id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet,
               fips, COALESCE(fireplacecnt, 0) AS fireplacecnt,
               COALESCE(garagecarcnt, 0) AS garagecarcnt,
               COALESCE(garagetotalsqft, 0) AS garagetotalsqft,
               COALESCE(hashottuborspa, 0) AS hashottuborspa, latitude, longitude,
               COALESCE(poolcnt, 0) AS poolcnt, yearbuilt, structuretaxvaluedollarcnt,
               taxvaluedollarcnt, COALESCE(taxdelinquencyflag, '0') AS taxdelinquencyflag,
               logerror, propertylandusedesc
        FROM extract
        WHERE propertylandusedesc = 'Single Family Residential'
    ) filled
) numbered
WHERE copy_number = 1
  AND bathroomcnt IS NOT NULL AND bedroomcnt IS NOT NULL
  AND calculatedfinishedsquarefeet IS NOT NULL AND fips IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND yearbuilt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
  AND taxvaluedollarcnt IS NOT NULL AND logerror IS NOT NULL AND propertylandusedesc IS NOT NULL
