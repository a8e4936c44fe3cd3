-- Each sale against the rules of the extract and the cleaning, with sets of ids per rule.
SELECT DISTINCT t.id, t.parcelid, CASE
    WHEN t.transactiondate IS NULL THEN 'no date'
    WHEN t.transactiondate < (SELECT max(o.transactiondate) FROM parcel_txns o WHERE o.parcelid = t.parcelid) THEN 'superseded'
    WHEN t.parcelid NOT IN (SELECT parcelid FROM parcels) THEN 'no property record'
    WHEN t.transactiondate > DATE '2017-12-31' THEN 'after cutoff'
    WHEN t.parcelid NOT IN (SELECT parcelid FROM parcels WHERE latitude + longitude IS NOT NULL) THEN 'no coordinates'
    WHEN t.parcelid NOT IN (
        SELECT parcelid FROM parcels JOIN propertylandusetype USING (propertylandusetypeid)
        WHERE latitude + longitude IS NOT NULL AND propertylandusedesc = 'Single Family Residential') THEN 'other land use'
    WHEN t.id IN (SELECT sale_id FROM prepared_rows) THEN 'prepared'
    WHEN t.logerror IS NOT NULL AND t.parcelid IN (
        SELECT parcelid FROM parcels JOIN propertylandusetype USING (propertylandusetypeid)
        WHERE latitude + longitude + bathroomcnt + bedroomcnt + calculatedfinishedsquarefeet + fips + yearbuilt
            + structuretaxvaluedollarcnt + taxvaluedollarcnt IS NOT NULL
          AND propertylandusedesc = 'Single Family Residential') THEN 'merged'
    ELSE 'incomplete' END AS outcome
FROM parcel_txns t
