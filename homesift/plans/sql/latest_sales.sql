-- Each parcel's sales on its latest non-null date, ties and repeated rows kept.
SELECT t.id, t.parcelid, t.logerror, t.transactiondate, t.loaded_at, m.max_transactiondate
FROM parcel_txns t
JOIN (
    SELECT parcelid, MAX(transactiondate) AS max_transactiondate
    FROM parcel_txns
    WHERE transactiondate IS NOT NULL
    GROUP BY parcelid
) m ON t.parcelid = m.parcelid AND t.transactiondate = m.max_transactiondate
