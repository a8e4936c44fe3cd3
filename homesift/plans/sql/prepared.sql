-- Prepared home sales: county names, integer flag, spa text, age, degrees, value per sq ft.
SELECT record_id, sale_id, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet AS sq_ft,
       CASE fips WHEN 6037 THEN 'LA County' WHEN 6059 THEN 'Orange County'
                 WHEN 6111 THEN 'Ventura County' ELSE CAST(fips AS VARCHAR) END AS county,
       fireplacecnt, garagecarcnt, garagetotalsqft, hashottuborspa,
       latitude / 1000000.0 AS latitude, longitude / 1000000.0 AS longitude, poolcnt,
       structuretaxvaluedollarcnt, taxvaluedollarcnt,
       CASE taxdelinquencyflag WHEN 'Y' THEN 1 WHEN '0' THEN 0 END AS taxdelinquencyflag,
       logerror, propertylandusedesc,
       CAST(CAST(trunc(hashottuborspa) AS BIGINT) AS VARCHAR) AS hot_tub_or_spa,
       CAST(2017 - trunc(yearbuilt) AS INTEGER) AS age,
       CASE WHEN calculatedfinishedsquarefeet = 0 THEN NULL
            ELSE taxvaluedollarcnt / calculatedfinishedsquarefeet END AS taxval_sqft
FROM tidied
