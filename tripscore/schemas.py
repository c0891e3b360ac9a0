"""Declared schemas and column lists shared by every job."""

from pyspark.sql import types as T

TRIP_KEYS = ["vehicle_id", "trip_id"]
SAMPLE_KEYS = ["vehicle_id", "trip_id", "datetime"]

TRIP_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ENGINE_COLUMNS = ["engine_coolant_temp", "eng_load", "fuel_level", "iat", "rpm"]

DRIVE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in ENGINE_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

WEATHER_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_kph", T.DoubleType()),
    T.StructField("conditions", T.StringType()),
])

# The weather columns that can become features of a trip.
WEATHER_COLUMNS = ["temperature_c", "precipitation_mm", "wind_kph", "conditions"]

TRIP_STATION_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("station_code", T.StringType()),
])

# The two hard-brake counts the score is built from.
BRAKES10 = "ft_sum_hard_brakes_10_flg_val"
BRAKES3 = "ft_sum_hard_brakes_3_flg_val"

# Per-trip event counts of the brake-count export: the two hard-brake counts,
# then six optional acceleration and deceleration totals.
COUNT_COLUMNS = [
    BRAKES10,
    BRAKES3,
    "ft_cnt_vehicle_deaccel_val",
    "ft_sum_time_deaccel_val",
    "ft_cnt_vehicle_accel_val",
    "ft_sum_hard_accel_10_flg_val",
    "ft_sum_hard_accel_3_flg_val",
    "ft_sum_time_accel_val",
]
OPTIONAL_COUNT_COLUMNS = COUNT_COLUMNS[2:]

ACCEL_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in COUNT_COLUMNS]
)

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# The eleven per-trip sensor aggregates, in output order.
AGGREGATE_COLUMNS = [
    "min_time",
    "max_time",
    "max_velocity",
    "avg_velocity",
    "max_coolant_temp",
    "max_eng_load",
    "max_fuel_level",
    "min_fuel_level",
    "max_iat",
    "min_iat",
    "max_rpm",
]

SUMMARY_COLUMNS = TRIP_KEYS + AGGREGATE_COLUMNS + [BRAKES10, BRAKES3]

# The nine sensor aggregates that are model features.
SENSOR_FEATURES = AGGREGATE_COLUMNS[2:]

# The ten model features, in model order: nine sensor aggregates, then the
# strict hard-brake count per hour (stored under the count's column name).
FEATURES = SENSOR_FEATURES + [BRAKES10]

LABEL = "aggressiveness_score"

# Fields of a trip-summary scoring request record.
REQUEST_FIELDS = ["vehicle_id", "trip_id"] + AGGREGATE_COLUMNS + [BRAKES10, BRAKES3]
