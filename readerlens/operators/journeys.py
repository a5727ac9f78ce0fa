"""Where visits lead: the chance of reaching registration, and journeys that many readers share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerlens.functions.classify import CONTENT_RULES, classify_content
from readerlens.operators.models import PAGE_VIEW, is_event
from readerlens.operators.recommendations import page_path
from readerlens.operators.sequences import session_views, with_previous

REGISTRATION = CONTENT_RULES[0][0]
TOLERANCE = 1e-10
STEPS_PER_WRITE = 8

SESSION = ["user_pseudo_id", "session_id"]
LEAST_PERCENT = 0.5
JOURNEY = ["page_1", "page_2", "page_3", "page_4"]


def title_moves(ev: DataFrame) -> DataFrame:
    """How often sessions go from one title to the next; ``from_title`` is NULL where they begin."""
    views = session_views(ev).select(*SESSION, "event_timestamp", "page_title")
    rows = with_previous(views, SESSION, "event_timestamp", ["page_title"], ["page_title"])
    return rows.groupBy(F.col("prev_page_title").alias("from_title"), F.col("page_title").alias("to_title")).agg(
        F.count("*").alias("moves"))


def pages_leading_to_registration(moves: DataFrame, out: str, tolerance: float = TOLERANCE) -> DataFrame:
    """The probability that a visitor at each title reaches a registration title before leaving.

    ``moves`` comes from :func:`title_moves`.  Visitors are taken to choose the
    next title by the current one alone, as often as observed.  Each step replaces
    a title's share by the mean share of the titles that follow it, and does the
    same with ``walking``, the probability that a visitor has neither registered
    nor left by then.  A share can only grow by that much in all further steps, so
    steps end once ``walking`` is below ``tolerance`` everywhere.  Every session
    ends, so it does get there.  Moves from a title to itself only delay the next
    one and are left out of the steps.

    Every few steps are written to a folder under ``out`` and read back, which
    keeps the plan short.
    """
    titles = (moves.groupBy(F.col("to_title").alias("page_title")).agg(F.sum("moves").alias("views"))
              .withColumn("content_category", classify_content("page_title")))
    registers = F.col("content_category") == REGISTRATION
    stays = moves.where("from_title = to_title").select(F.col("from_title").alias("page_title"), F.col("moves").alias("stays"))
    goes_on = F.col("moves") / (F.col("views") - F.coalesce("stays", F.lit(0)))
    steps = (moves.where("from_title != to_title").join(titles.where(~registers).join(stays, "page_title", "left"), F.col("from_title") == F.col("page_title"))
             .select("from_title", "to_title", goes_on.alias("weight")))
    registered = titles.where(registers).select(F.col("page_title").alias("from_title"), F.col("page_title").alias("to_title"), F.lit(1.0).alias("weight"))
    spark = moves.sparkSession
    steps.union(registered).write.parquet(f"{out}/steps")
    steps = spark.read.parquet(f"{out}/steps")

    at = titles.select("page_title", registers.cast("double").alias("share"), (~registers).cast("double").alias("walking"))
    walking, writes = 1.0, 0
    while walking >= tolerance:
        for _ in range(STEPS_PER_WRITE):
            at = (steps.join(at, F.col("to_title") == F.col("page_title")).groupBy(F.col("from_title").alias("page_title"))
                  .agg(F.sum(F.col("weight") * F.col("share")).alias("share"), F.sum(F.col("weight") * F.col("walking")).alias("walking")))
        at.write.parquet(f"{out}/shares-{writes}")
        at = spark.read.parquet(f"{out}/shares-{writes}")
        walking, writes = at.agg(F.max("walking")).first()[0] or 0.0, writes + 1
    share = F.least(F.coalesce("share", F.lit(0.0)), F.lit(1.0))
    return titles.join(at, "page_title", "left").select("page_title", "content_category", "views", share.alias("registration_share"))


def viewed_in_sessions(ev: DataFrame) -> DataFrame:
    """The different views of each session: ``page`` and ``at``, its place in the order of time and page."""
    seen = ev.where(is_event(PAGE_VIEW) & F.col("page_url").isNotNull() & F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    seen = seen.select(*SESSION, "event_timestamp", page_path("page_url").alias("page")).distinct()
    return seen.select(*SESSION, "page", F.struct("event_timestamp", "page").alias("at"))


def pages_in_turn(views: DataFrame) -> DataFrame:
    """Pairs of different pages that a session views one after the other, not necessarily at once.

    ``first_b`` is the earliest view of ``b`` after any of ``a``; ``last_a`` is the
    latest view of ``a`` before any of ``b``.  Each view meets its session's other
    pages, not its other views.
    """
    pages = views.groupBy(*SESSION, F.col("page").alias("other")).agg(F.min("at").alias("first"), F.max("at").alias("last"))

    def turn(a: str, b: str, first_b: Column, last_a: Column) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"), first_b.alias("first_b"), last_a.alias("last_a"))

    at, never = F.col("at"), F.when(F.lit(False), F.col("at"))
    met = views.join(pages, SESSION).where("page != other").select(*SESSION, F.inline(F.array(
        turn("other", "page", F.when(F.col("first") < at, at), never), turn("page", "other", never, F.when(F.col("last") > at, at)))))
    return (met.where("first_b is not null or last_a is not null").groupBy(*SESSION, "a", "b")
            .agg(F.min("first_b").alias("first_b"), F.max("last_a").alias("last_a")))


def reading_journeys(views: DataFrame, out: str, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Series of two to four different pages that at least ``least_percent`` of all sessions view in this order.

    ``views`` comes from :func:`viewed_in_sessions`; other views may lie between.
    Journeys grow page by page from those that are common enough, as no journey is
    more common than a part of it.  A session's pairs of pages suffice to follow it
    through four: it views a, b, c, d in turn if its first b after an a comes before
    its last c ahead of a d.  Pairs and series of three are written under ``out``,
    as later steps read them again.  Pages common enough are few; they are numbered in their
    order, so that the many pairs hold numbers instead of long addresses.
    """
    spark = views.sparkSession
    all_sessions = views.select(*SESSION).distinct().count()
    enough = F.col("sessions") * 100 >= all_sessions * least_percent

    def common(found: DataFrame, pages: list[str]) -> DataFrame:
        return found.groupBy(*pages).agg(F.count("*").alias("sessions")).where(enough)

    def stored(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    often = common(views.select(*SESSION, "page").distinct(), ["page"])
    numbers = stored(often.select("page", F.row_number().over(Window.orderBy("page")).alias("number")), "pages")
    numbered = views.join(numbers, "page").select(
        *SESSION, F.col("number").alias("page"), F.struct("at.event_timestamp", "number").alias("at"))
    pairs = stored(pages_in_turn(numbered), "pairs")
    twos = common(pairs, ["a", "b"])
    pairs = pairs.join(twos.select("a", "b"), ["a", "b"])

    start = pairs.select(*SESSION, F.col("a").alias("page_1"), F.col("b").alias("page_2"), "first_b")
    onward = pairs.select(*SESSION, F.col("a").alias("from"), F.col("b").alias("to"), "last_a")
    threes = start.join(onward, SESSION).where("page_2 = from and page_1 != to and first_b <= last_a")
    threes = stored(threes.select(*SESSION, "page_1", "page_2", F.col("to").alias("page_3"), "first_b"), "threes")
    common_threes = common(threes, JOURNEY[:3])
    fours = (threes.join(common_threes.drop("sessions"), JOURNEY[:3]).join(onward, SESSION)
             .where("page_3 = from and to not in (page_1, page_2) and first_b < last_a").withColumnRenamed("to", "page_4"))

    journeys = twos.withColumnsRenamed({"a": "page_1", "b": "page_2"})
    for longer in (common_threes, common(fours, JOURNEY)):
        journeys = journeys.unionByName(longer, allowMissingColumns=True)
    for place in JOURNEY:
        names = numbers.select(F.col("number").alias(place), F.col("page").alias("name"))
        journeys = journeys.join(names, place, "left").drop(place).withColumnRenamed("name", place)
    return journeys.select(*JOURNEY, "sessions", (F.col("sessions") / all_sessions * 100).alias("share"))
