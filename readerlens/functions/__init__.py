"""Column expressions: parameter lookup, time parts, rounding, classifiers and scores."""

from readerlens.functions.params import first_param
from readerlens.functions.timeparts import (
    utc_date, utc_hour, utc_day_of_week, utc_hour_start, micros_to_timestamp, whole_seconds,
)
from readerlens.functions.rounding import round_half_away, ratio
from readerlens.functions.classify import (
    classify_content, classify_channel, classify_user_segment, weekday_name,
    CONTENT_RULES, CHANNEL_SOCIAL_SOURCES, WEEKDAY_NAMES,
)
from readerlens.functions.scores import (
    score_device, score_engagement, score_lifetime_value, score_content_popularity,
    ENGAGEMENT_SCORE_MAX,
)

__all__ = [
    "first_param", "utc_date", "utc_hour", "utc_day_of_week", "utc_hour_start",
    "micros_to_timestamp", "whole_seconds", "round_half_away", "ratio",
     "classify_user_segment",
    "CONTENT_RULES", "CHANNEL_SOCIAL_SOURCES", "WEEKDAY_NAMES",
    "score_device", "score_engagement", "score_lifetime_value", "score_content_popularity",
    "ENGAGEMENT_SCORE_MAX",
]
