"""The flat event model: one row per collected event, 22 columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.functions.params import first_param
from readerlens.schema import FLAT_COLUMNS


def flat_event_columns(params: str = "event_params") -> list:
    """The 22 flat columns as expressions over a raw event row."""
    return [
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("event_date"),
        F.col("user_pseudo_id"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.web_info.browser").alias("browser"),
        F.col("device.mobile_brand_name").alias("mobile_brand"),
        F.col("device.mobile_model_name").alias("mobile_model"),
        F.col("device.language").alias("language"),
        F.col("device.screen_resolution").alias("screen_resolution"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.country").alias("country"),
        F.col("geo.region").alias("region"),
        F.col("geo.city").alias("city"),
        F.col("traffic_source.source").alias("acquisition_source"),
        F.col("traffic_source.medium").alias("acquisition_medium"),
        F.col("traffic_source.name").alias("campaign_name"),
        first_param(params, "ga_session_id", "int_value").alias("session_id"),
        first_param(params, "page_title", "string_value").alias("page_title"),
        first_param(params, "page_location", "string_value").alias("page_url"),
        F.col("event_name"),
        F.col("event_timestamp"),
        first_param(params, "engagement_time_msec", "int_value").alias("engagement_time_msec"),
    ]


def flatten_events(raw: DataFrame) -> DataFrame:
    """Flatten raw events: nested device, geo and traffic fields become columns,
    and the session id, page title, page URL and engagement time are read from
    the first parameter entry with that key.  Repeats are kept; text is left
    as exported.  Unused columns are pruned by the optimizer, so a report that
    needs three of the 22 columns reads only those from Parquet.
    """
    out = raw.select(*flat_event_columns())
    assert out.columns == FLAT_COLUMNS
    return out
