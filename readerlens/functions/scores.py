"""Weighted scores of the overview reports.

Weights are keyword arguments whose defaults are the site's published
formulas.  All scores are rounded to two places, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerlens.functions.rounding import round_half_away

# Largest value the engagement score can reach: 10*10 + 20*2.5 + 120*0.5 + 50*0.5.
ENGAGEMENT_SCORE_MAX = 235.0


def score_device(users: Column, mean_ms: Column, sessions: Column,
                 w_users: float = 0.3, w_seconds: float = 0.4, w_sessions: float = 0.3) -> Column:
    """Device performance: users, mean engagement seconds and sessions, weighted."""
    return round_half_away(users * w_users + mean_ms / 1000.0 * w_seconds + sessions * w_sessions)


def engagement_points(days: Column, sessions: Column, minutes: Column, titles: Column) -> Column:
    """Unrounded engagement points 0..235 from capped activity measures."""
    return (
        F.least(days, F.lit(10)) * 10.0
        + F.least(sessions, F.lit(20)) * 2.5
        + F.least(minutes, F.lit(120.0)) * 0.5
        + F.least(titles, F.lit(50)) * 0.5
    )


def score_engagement(days: Column, sessions: Column, minutes: Column, titles: Column,
                     rescale_to_100: bool = False) -> Column:
    """Engagement score; on the 0..235 point scale, or rescaled to 0..100."""
    points = engagement_points(days, sessions, minutes, titles)
    if rescale_to_100:
        points = points * 100.0 / ENGAGEMENT_SCORE_MAX
    return round_half_away(points)


def score_lifetime_value(mean_score: Column, mean_tenure: Column, mean_titles: Column,
                         mean_minutes: Column) -> Column:
    """Lifetime-value score of a segment from its unrounded means."""
    return round_half_away(mean_score * 0.3 + mean_tenure * 0.2 + mean_titles * 0.2 + mean_minutes * 0.3)


def score_content_popularity(views: Column, viewers: Column, minutes_on_page: Column) -> Column:
    """Popularity of a page from views, viewers and mean minutes on the page."""
    return round_half_away(views * 0.4 + viewers * 0.3 + minutes_on_page * 20.0 * 0.3)
