"""Declared schemas of the inputs.

Declaring them spares an inference pass over the data and keeps a stream's
schema fixed even when its folder starts empty.
"""

from pyspark.sql import types as T

# The booking feed, one row per booking event. ``ci_year`` names the year
# directory a row came from.
BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("srch_ci", T.StringType()),
    T.StructField("srch_co", T.StringType()),
    T.StructField("lag_day", T.StringType()),
    T.StructField("diff", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("ci_year", T.IntegerType()),
])

BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]

# The hotel-weather feed: headerless comma-separated text, so columns are
# positional. Used ones: _c0 hotel id, _c7 latitude, _c8 longitude,
# _c11 average temperature in Fahrenheit, _c12 in Celsius, _c13 reading day.
WEATHER_FEED = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("_c1", T.StringType()),
    T.StructField("_c2", T.StringType()),
    T.StructField("_c3", T.StringType()),
    T.StructField("_c4", T.StringType()),
    T.StructField("_c5", T.StringType()),
    T.StructField("_c6", T.StringType()),
    T.StructField("_c7", T.DoubleType()),
    T.StructField("_c8", T.DoubleType()),
    T.StructField("_c9", T.StringType()),
    T.StructField("_c10", T.StringType()),
    T.StructField("_c11", T.DoubleType()),
    T.StructField("_c12", T.DoubleType()),
    T.StructField("_c13", T.DateType()),
])

# Weather readings after naming the used positional columns.
WEATHER = T.StructType([
    T.StructField("hotel_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("avg_tmpr_f", T.DoubleType()),
    T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("wthr_date", T.DateType()),
])

HOTELS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One enriched stay: a booking paired with one passing weather reading of
# its hotel.
ENRICHED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hotel_id", T.LongType()),
    T.StructField("srch_ci", T.DateType()),
    T.StructField("srch_co", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("avg_tmpr_f", T.DoubleType()),
    T.StructField("avg_tmpr_c", T.DoubleType()),
    T.StructField("wthr_date", T.DateType()),
    T.StructField("diff_days", T.IntegerType()),
    T.StructField("stay_type", T.StringType()),
])

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

STAY_REPORT = T.StructType([
    T.StructField("hotel_id", T.LongType()),
    T.StructField("stay_type", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
