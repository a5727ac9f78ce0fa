"""Pages to suggest to a reader, judged by what readers of the same pages also viewed.

Two pages are alike if many of their viewers are the same.  Comparing all pages
that a reader viewed costs the square of their number, and a shared browser may
have viewed most of the site.  Its pages are therefore dealt into groups, and each
group meets all its pages in a task of its own, so nothing is left out and no task
pairs a whole browser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerlens.operators.models import PAGE_VIEW, is_event

NEIGHBOURS = 20
RECOMMENDED = 10
GROUP_PAGES = 64
MILLION = 1_000_000


def page_path(url: str) -> Column:
    """An address up to its first ``?`` or ``#``."""
    return F.regexp_extract(url, "^[^?#]*", 0)


def viewed_pages(ev: DataFrame) -> DataFrame:
    """Each identified user's different pages."""
    seen = ev.where(is_event(PAGE_VIEW) & F.col("user_pseudo_id").isNotNull() & F.col("page_url").isNotNull())
    return seen.select("user_pseudo_id", page_path("page_url").alias("page")).distinct()


def common_viewers(views: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """How many users viewed both ``page`` and ``other``, for all different pages with a common viewer."""
    user = "user_pseudo_id"
    groups = views.groupBy(user).agg(F.ceil(F.count("*") / group_pages).alias("groups"))
    dealt = views.join(groups, user)
    left = dealt.select(user, "page", F.pmod(F.xxhash64("page"), F.col("groups")).alias("group"))
    right = dealt.select(user, F.col("page").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    return left.join(right, [user, "group"]).where("page != other").groupBy("page", "other").agg(F.count("*").alias("both"))


def page_neighbours(views: DataFrame) -> DataFrame:
    """For each page the 20 pages with the most similar viewers, as ``other`` and ``sim`` in millionths.

    Similarity is the number of common viewers over the geometric mean of both
    pages' viewers.  Ties go to the smaller page.
    """
    viewers = views.groupBy("page").agg(F.count("*").alias("viewers"))
    pairs = (common_viewers(views).join(viewers, "page")
             .join(viewers.select(F.col("page").alias("other"), F.col("viewers").alias("other_viewers")), "other"))
    cosine = F.col("both") / F.sqrt(F.col("viewers").cast("double") * F.col("other_viewers"))
    pairs = pairs.select("page", "other", F.floor(cosine * MILLION + 0.5).alias("sim"))
    nearest = Window.partitionBy("page").orderBy(F.desc("sim"), "other")
    return pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS).drop("place")


def recommend_pages(views: DataFrame) -> DataFrame:
    """Up to ten pages for each user of ``views`` (see :func:`viewed_pages`) that they haven't viewed.

    A page scores the sum of its similarities to the user's pages that have it as
    a neighbour; similarities are added up as whole millionths, so the order of
    rows doesn't matter.
    """
    near = page_neighbours(views).groupBy("page").agg(F.collect_list(F.struct(F.col("other").alias("page"), "sim")).alias("near"))
    itself = F.struct(F.col("page"), F.lit(None).cast("long").alias("sim"))
    offered = views.join(near, "page", "left").select(
        "user_pseudo_id", F.inline(F.concat(F.coalesce("near", F.array().cast("array<struct<page:string,sim:bigint>>")), F.array(itself))))
    scores = (offered.groupBy("user_pseudo_id", "page").agg(F.sum("sim").alias("score"), F.bool_or(F.col("sim").isNull()).alias("viewed"))
              .where("not viewed and score > 0"))
    best = Window.partitionBy("user_pseudo_id").orderBy(F.desc("score"), "page")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= RECOMMENDED)
            .select("user_pseudo_id", "rank", "page", (F.col("score") / MILLION).alias("score")))


def regional_views(ev: DataFrame, governorates: DataFrame, country: str = "Egypt") -> DataFrame:
    """How often each user viewed each page from each governorate, by the region that the export names."""
    seen = ev.where(is_event(PAGE_VIEW) & (F.col("country") == country) & F.col("user_pseudo_id").isNotNull() & F.col("page_url").isNotNull())
    counted = seen.groupBy("region", page_path("page_url").alias("page"), "user_pseudo_id").agg(F.count("*").alias("views"))
    return counted.join(governorates.select("gov_id", F.col("web_region").alias("region")), "region").drop("region")


def regional_page_preferences(views: DataFrame, more_than: int = 10) -> DataFrame:
    """How much more popular each page is in a governorate than in the country.

    ``views`` comes from :func:`regional_views`.  A page's share of the
    governorate's users is divided by its share of all users; users seen in several
    governorates count in each, but once in the country.  Pages with up to
    ``more_than`` views in a governorate aren't listed for it.
    """
    users = F.count_distinct("user_pseudo_id")
    local = views.groupBy("gov_id", "page").agg(F.sum("views").alias("views"), users.alias("viewers")).where(F.col("views") > more_than)
    everyone = views.agg(users).first()[0]
    shares = (local.join(views.groupBy("gov_id").agg(users.alias("gov_users")), "gov_id")
              .join(views.groupBy("page").agg(users.alias("page_users")), "page")
              .withColumn("local_share", F.col("viewers") / F.col("gov_users"))
              .withColumn("national_share", F.col("page_users") / F.lit(everyone)))
    return shares.select("gov_id", "page", "views", "viewers", "local_share", "national_share",
                         (F.col("local_share") / F.col("national_share")).alias("preference"))
