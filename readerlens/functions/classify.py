"""Rule-based labels for pages, traffic channels, readers and weekdays.

Rules are checked in order and the first that matches wins, as a chain of
``F.when`` branches.  Rule lists are arguments with the site's rules as
defaults, so a team can extend them without touching the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content categories and their title keywords (Arabic and English), in rule order.
# A lower-cased title containing any keyword of a rule gets that rule's label.
CONTENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Registration", ("تسجيل", "register", "login")),
    ("Student Portal", ("طالب", "student")),
    ("Teacher Portal", ("معلم", "مدرس", "teacher")),
    ("Library", ("مكتبة", "كتب", "library", "books")),
    ("Reading Content", ("قراءة", "reading")),
)
CONTENT_OTHER = "Other"

# Traffic sources whose name marks a social channel (case-sensitive substrings).
CHANNEL_SOCIAL_SOURCES: tuple[str, ...] = ("facebook", "instagram", "twitter")

# English weekday names for day-of-week numbers 1..7, Sunday first.
WEEKDAY_NAMES: tuple[str, ...] = (
    "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for word in words:
        hit = text.contains(F.lit(word))
        cond = hit if cond is None else (cond | hit)
    return cond


def classify_content(title: Column | str, rules=CONTENT_RULES, other: str = CONTENT_OTHER) -> Column:
    """Content category of a page title by keyword substrings of its lower-cased text.

    A NULL title matches no rule and falls through to ``other``.
    """
    lowered = F.lower(_col(title))
    expr = None
    for label, words in rules:
        cond = _contains_any(lowered, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def classify_channel(source: Column | str, medium: Column | str,
                     social_sources: Sequence[str] = CHANNEL_SOCIAL_SOURCES) -> Column:
    """Channel group of a (source, medium) pair; comparisons are case-sensitive.

    A NULL medium fails every medium test, a NULL source every source test.
    """
    source, medium = _col(source), _col(medium)
    social = _contains_any(source, social_sources)
    return (
        F.when((source == "(direct)") & (medium == "(none)"), F.lit("Direct"))
        .when(medium == "organic", F.lit("Organic Search"))
        .when(social, F.lit("Organic Social"))
        .when(medium == "referral", F.lit("Referral"))
        .when(medium == "email", F.lit("Email"))
        .otherwise(F.lit("Other"))
    )


def classify_user_segment(active_days: Column | str, minutes: Column | str) -> Column:
    """Reader segment from active days and total engagement minutes.

    Power Reader: 7+ days and over 60 minutes; Active Reader: 3+ days and over
    30; Casual Reader: 1+ days and over 10; One-Time Visitor: exactly one day
    and at most 10; everyone else (several days with little time) Inactive.
    """
    d, m = _col(active_days), _col(minutes)
    return (
        F.when((d >= 7) & (m > 60), F.lit("Power Reader"))
        .when((d >= 3) & (m > 30), F.lit("Active Reader"))
        .when((d >= 1) & (m > 10), F.lit("Casual Reader"))
        .when((d == 1) & (m <= 10), F.lit("One-Time Visitor"))
        .otherwise(F.lit("Inactive"))
    )


def weekday_name(day_of_week: Column | str) -> Column:
    """English name of a weekday number 1 = Sunday .. 7 = Saturday; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, _col(day_of_week) - 1)
