"""Column names and declared schemas of the departure tables.

Raw departure tables arrive as text: every one of the 29 source fields is a
string, followed by three delivery columns (``trailing``, ``source_file``,
``line_no``).  Reading always uses the declared schema below, never schema
inference, so a scan costs exactly one pass and its types never drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 source fields of a delivered departure file, in file order.
RAW_SOURCE_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "airline_id",
    "unique_carrier", "tail_num", "origin", "dest", "crs_dep_time",
    "dep_time", "dep_delay", "taxi_out", "taxi_in", "crs_arr_time",
    "arr_time", "arr_delay", "cancelled", "cancellation_code", "diverted",
    "crs_elapsed_time", "actual_elapsed_time", "air_time", "distance",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
]

# Delivery columns that follow the 29 source fields.
RAW_DELIVERY_COLUMNS = ["trailing", "source_file", "line_no"]

RAW_COLUMNS = RAW_SOURCE_COLUMNS + RAW_DELIVERY_COLUMNS

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_SOURCE_COLUMNS + ["trailing", "source_file"]]
    + [T.StructField("line_no", T.LongType(), True)]
)

# Names the analysis gives the 29 source fields, by position.
TYPED_COLUMNS = [
    "Year", "Month", "Day", "Dow", "CarrierId", "Carrier", "TailNum", "Origin",
    "Dest", "CRSDepTime", "DepTime", "DepDelay", "TaxiOut", "TaxiIn", "CRSArrTime",
    "ArrTime", "ArrDelay", "Cancelled", "CancellationCode", "Diverted",
    "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Typed columns holding fractional numbers.
DOUBLE_COLUMNS = ["Month", "Day", "CRSDepTime", "Dow", "DepTime", "DepDelay", "Distance"]

# Typed columns left as text, exactly as delivered.
TEXT_COLUMNS = ["CarrierId", "Carrier", "TailNum", "Origin", "Dest", "CancellationCode"]

# Typed columns holding whole numbers (the remaining 16).
INT_COLUMNS = [c for c in TYPED_COLUMNS if c not in DOUBLE_COLUMNS and c not in TEXT_COLUMNS]

NUMERIC_COLUMNS = [c for c in TYPED_COLUMNS if c not in TEXT_COLUMNS]


def typed_type(name: str) -> T.DataType:
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


TYPED_SCHEMA = T.StructType(
    [T.StructField(c, typed_type(c), True) for c in TYPED_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
)

# Columns of the cleaned, labelled feature table, in stored order.
FEATURE_COLUMNS = [
    "Year", "Delay", "Month", "Day", "Dow", "Hour", "Distance",
    "Carrier", "Origin", "Dest", "HDays", "Delayed",
]

FEATURE_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType(), True),
    T.StructField("Delay", T.DoubleType(), True),
    T.StructField("Month", T.DoubleType(), True),
    T.StructField("Day", T.DoubleType(), True),
    T.StructField("Dow", T.DoubleType(), True),
    T.StructField("Hour", T.DoubleType(), True),
    T.StructField("Distance", T.DoubleType(), True),
    T.StructField("Carrier", T.StringType(), True),
    T.StructField("Origin", T.StringType(), True),
    T.StructField("Dest", T.StringType(), True),
    T.StructField("HDays", T.DoubleType(), True),
    T.StructField("Delayed", T.DoubleType(), False),
])

# Categorical feature columns of the predict job, in one-hot block order.
CATEGORICAL_COLUMNS = ["Month", "Day", "Dow", "Hour", "Carrier", "Dest"]

# Numeric feature columns that follow the one-hot blocks.
NUMERIC_FEATURE_COLUMNS = ["Delay", "Distance", "HDays"]

# Numeric feature matrix of the exploration models.
EXPLORATION_FEATURES = ["Month", "Day", "Dow", "Hour", "Distance", "HDays"]

# Delay cause columns, in source order.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Departure delay, in minutes, from which a departure counts as delayed.
DELAY_THRESHOLD_MINUTES = 15.0
