"""Declared schemas of the raw tables and the column order of the extract.

Reading with a declared schema keeps types stable whatever the files hold, lets Spark skip
schema inference, and makes a drifted file fail loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Property record columns, in stored order.
PARCEL_FIELDS = [
    ("id", L), ("parcelid", L), ("airconditioningtypeid", I), ("architecturalstyletypeid", I),
    ("basementsqft", D), ("bathroomcnt", D), ("bedroomcnt", D), ("buildingclasstypeid", I),
    ("buildingqualitytypeid", I), ("calculatedbathnbr", D), ("decktypeid", I),
    ("finishedfloor1squarefeet", D), ("calculatedfinishedsquarefeet", D),
    ("finishedsquarefeet12", D), ("fips", D), ("fireplacecnt", D), ("garagecarcnt", D),
    ("garagetotalsqft", D), ("hashottuborspa", D), ("heatingorsystemtypeid", I),
    ("latitude", D), ("longitude", D), ("lotsizesquarefeet", D), ("poolcnt", D),
    ("propertycountylandusecode", S), ("propertylandusetypeid", I), ("propertyzoningdesc", S),
    ("rawcensustractandblock", D), ("regionidcity", D), ("regionidcounty", D),
    ("regionidneighborhood", D), ("regionidzip", D), ("roomcnt", D), ("storytypeid", I),
    ("threequarterbathnbr", D), ("typeconstructiontypeid", I), ("unitcnt", D),
    ("yearbuilt", D), ("numberofstories", D), ("structuretaxvaluedollarcnt", D),
    ("taxvaluedollarcnt", D), ("assessmentyear", D), ("landtaxvaluedollarcnt", D),
    ("taxamount", D), ("taxdelinquencyflag", S), ("taxdelinquencyyear", D),
    ("censustractandblock", D),
]

SALE_FIELDS = [
    ("id", L), ("parcelid", L), ("logerror", D), ("transactiondate", T.DateType()),
    ("loaded_at", T.TimestampType()),
]

# Code lookups: table name -> (code column, description column), in join order.
LOOKUPS = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PARCELS = struct(PARCEL_FIELDS)
PARCEL_TXNS = struct(SALE_FIELDS)
LOOKUP_SCHEMAS = {name: struct([(code, I), (desc, S)]) for name, (code, desc) in LOOKUPS.items()}

TABLE_SCHEMAS = {"parcels": PARCELS, "parcel_txns": PARCEL_TXNS, **LOOKUP_SCHEMAS}

PARCEL_COLUMNS = [name for name, _ in PARCEL_FIELDS]
DESCRIPTION_COLUMNS = [desc for _, desc in LOOKUPS.values()]
EXTRACT_COLUMNS = PARCEL_COLUMNS + ["sale_id", "logerror", "transactiondate"] + DESCRIPTION_COLUMNS

EXTRACT = struct(
    PARCEL_FIELDS
    + [("sale_id", L), ("logerror", D), ("transactiondate", T.DateType())]
    + [(desc, S) for desc in DESCRIPTION_COLUMNS]
)

# Column order of the prepared home sales.
PREPARED_FIELDS = [
    ("record_id", L), ("sale_id", L), ("bathroomcnt", D), ("bedroomcnt", D), ("sq_ft", D),
    ("county", S), ("fireplacecnt", D), ("garagecarcnt", D), ("garagetotalsqft", D),
    ("hashottuborspa", D), ("latitude", D), ("longitude", D), ("poolcnt", D),
    ("structuretaxvaluedollarcnt", D), ("taxvaluedollarcnt", D), ("taxdelinquencyflag", I),
    ("logerror", D), ("propertylandusedesc", S), ("hot_tub_or_spa", S), ("age", I),
    ("taxval_sqft", D),
]
PREPARED_COLUMNS = [name for name, _ in PREPARED_FIELDS]
