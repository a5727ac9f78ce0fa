"""Declared schemas of the raw event export and of the flat event model."""

from pyspark.sql import types as T

S = T.StringType()

DEVICE = T.StructType([
    T.StructField("category", S),
    T.StructField("operating_system", S),
    T.StructField("web_info", T.StructType([T.StructField("browser", S)])),
    T.StructField("mobile_brand_name", S),
    T.StructField("mobile_model_name", S),
    T.StructField("language", S),
    T.StructField("screen_resolution", S),
])

GEO = T.StructType([
    T.StructField("continent", S),
    T.StructField("country", S),
    T.StructField("region", S),
    T.StructField("city", S),
])

TRAFFIC_SOURCE = T.StructType([
    T.StructField("source", S),
    T.StructField("medium", S),
    T.StructField("name", S),
])

PARAM = T.StructType([
    T.StructField("key", S),
    T.StructField("value", T.StructType([
        T.StructField("string_value", S),
        T.StructField("int_value", T.LongType()),
    ])),
])

# One row per collected event, as exported; `shard` is the export day.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("shard", S),
    T.StructField("event_date", S),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", S),
    T.StructField("user_pseudo_id", S),
    T.StructField("device", DEVICE),
    T.StructField("geo", GEO),
    T.StructField("traffic_source", TRAFFIC_SOURCE),
    T.StructField("event_params", T.ArrayType(PARAM)),
])

RAW_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# The flat event model every report derives from, in output order.
FLAT_COLUMNS = [
    "event_date", "user_pseudo_id",
    "device_category", "operating_system", "browser", "mobile_brand", "mobile_model",
    "language", "screen_resolution",
    "continent", "country", "region", "city",
    "acquisition_source", "acquisition_medium", "campaign_name",
    "session_id", "page_title", "page_url",
    "event_name", "event_timestamp", "engagement_time_msec",
]
