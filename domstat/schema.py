"""Schemas of the raw registry rows and of the clean buildings table."""

from pyspark.sql import types as T

# Raw registry rows as an extract delivers them.  Only the id and the
# coordinates arrive typed; every other value is text.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("population", T.StringType()),
        T.StructField("square", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("locality_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("communal_service_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("maintenance_year", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The served buildings table, in served column order.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("house_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("square", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("locality_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("communal_service_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("maintenance_year", T.LongType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Columns parsed from text during cleaning.
PARSED_COLUMNS = ["maintenance_year", "square", "population", "communal_service_id"]
TEXT_COLUMNS = ["region", "locality_name", "address", "full_address", "description"]
