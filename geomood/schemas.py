"""Fixed schemas of the raw inputs and stored tables.

Schemas are declared, never inferred: inference turns station ids such as
``010003`` into numbers and passes 64-bit status ids through doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("geo", POINT),
    T.StructField("coordinates", POINT),
    T.StructField("place", T.StructType([
        T.StructField("country_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("received_at", T.TimestampType()),
])

STATUS_COLUMNS = [f.name for f in STATUS.fields]

# Stored raw statuses keep microsecond arrival times in their JSON text.
JSON_TIMESTAMP_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Typed post: the unit of enrichment.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("text", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.DoubleType()),
])

POST_COLUMNS = [f.name for f in POST.fields]

# Point-feature layout of the post table; ``day`` is the partition column.
POST_FEATURE = T.StructType([
    T.StructField("fid", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("tokens", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("day", T.DateType()),
])

POST_FEATURE_COLUMNS = [f.name for f in POST_FEATURE.fields]

# Weather observation with the station's coordinates.
OBSERVATION_COLUMNS = ["station_id", "date", "lat", "lon", "max_temperature",
                       "rainfall", "max_wind_speed", "mslp"]

# Point-feature layout of weather; the feature id is the station.
WEATHER_FEATURE_COLUMNS = ["fid", "location", "date", "maxTemperature", "rainfall",
                           "maxwindspeed", "mslp", "lat", "lon", "day"]

# Stored weather table, keyed by station and day.
WEATHER_TABLE_COLUMNS = ["station_id", "date", "day", "lat", "lon", "location",
                         "max_temperature", "rainfall", "max_wind_speed", "mslp"]

# The 22 columns of the daily weather CSV export: our snake_case name, then
# the header text the export carries (the gust direction header really ends
# in a space).
WEATHER_CSV_HEADERS = [
    ("station_id", "StationId"),
    ("date", "Date"),
    ("min_temp", "Minimum temperature (°C)"),
    ("max_temp", "Maximum temperature (°C)"),
    ("rainfall", "Rainfall (mm)"),
    ("evaporation", "Evaporation (mm)"),
    ("sunshine", "Sunshine (hours)"),
    ("gust_dir", "Direction of maximum wind gust "),
    ("gust_speed", "Speed of maximum wind gust (km/h)"),
    ("gust_time", "Time of maximum wind gust"),
    ("temp_9am", "9am Temperature (°C)"),
    ("rh_9am", "9am relative humidity (%)"),
    ("cloud_9am", "9am cloud amount (oktas)"),
    ("wind_dir_9am", "9am wind direction"),
    ("wind_speed_9am", "9am wind speed (km/h)"),
    ("mslp_9am", "9am MSL pressure (hPa)"),
    ("temp_3pm", "3pm Temperature (°C)"),
    ("rh_3pm", "3pm relative humidity (%)"),
    ("cloud_3pm", "3pm cloud amount (oktas)"),
    ("wind_dir_3pm", "3pm wind direction"),
    ("wind_speed_3pm", "3pm wind speed (km/h)"),
    ("mslp_3pm", "3pm MSL pressure (hPa)"),
]

WEATHER_TEXT_COLUMNS = ["station_id", "date", "gust_dir", "gust_time",
                        "wind_dir_9am", "wind_dir_3pm"]
WEATHER_NUMERIC_COLUMNS = [name for name, _ in WEATHER_CSV_HEADERS
                           if name not in WEATHER_TEXT_COLUMNS]

# The CSV is read with every column as text; numbers are converted after.
WEATHER_CSV_RAW = T.StructType([T.StructField(name, T.StringType())
                                for name, _ in WEATHER_CSV_HEADERS])

STATION_CSV_RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
])

# Measures the geo-referencing job requires on every row.
REQUIRED_MEASURES = [("max_temp", "max_temperature"), ("rainfall", "rainfall"),
                     ("gust_speed", "max_wind_speed"), ("mslp_9am", "mslp")]
