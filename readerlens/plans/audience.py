"""Audience jobs: paths, rebuilt sessions, dominant browsers, searches,
downloads and sketch-based dashboard figures.  Each takes ``(spark, root)``."""

from __future__ import annotations

from readerlens.config import ReportWindow
from readerlens.operators import approx as A
from readerlens.operators import comparisons as C
from readerlens.operators import journeys as J
from readerlens.operators import returning
from readerlens.operators import sequences as S
from readerlens.operators import recommendations as R
from readerlens.operators import traffic as T
from readerlens.operators.prediction import first_week_features, fit_return_model
from readerlens.plans.site import FLAT_EVENTS_SQL, W, _channel_case, _content_case, raw_events, window_events
from readerlens.sources.tables import read_table
from readerlens.sources.workdir import work_dir


def sessionize_by_inactivity(spark, root):
    return S.sessionize_by_inactivity(window_events(spark, root))


def page_transitions(spark, root):
    return S.page_transitions(window_events(spark, root))


def landing_exit_pages(spark, root):
    return S.landing_exit_pages(window_events(spark, root))


def kiosk_traffic_share(spark, root):
    return T.kiosk_traffic_share(window_events(spark, root))


def search_terms(spark, root):
    return T.search_terms(raw_events(spark, root))


def file_downloads(spark, root):
    return T.file_downloads(raw_events(spark, root))


def content_category_trends(spark, root):
    return T.content_category_trends(window_events(spark, root))


def language_breakdown(spark, root):
    return T.language_breakdown(window_events(spark, root))


def approx_daily_users(spark, root):
    return A.approx_daily_users(window_events(spark, root))


def approx_page_viewers(spark, root):
    return A.approx_page_viewers(window_events(spark, root))


def engagement_time_quantiles(spark, root):
    return A.engagement_time_quantiles(window_events(spark, root))


def predict_user_return(spark, root, out: str | None = None):
    """Fit and score the first-week return model over the reporting window; its
    features are written to ``out``, as the fit reads them many times."""
    out = out or work_dir(spark, "return-model")
    first_week_features(window_events(spark, root), W.end_date).write.parquet(f"{out}/features")
    return fit_return_model(spark.read.parquet(f"{out}/features"))


def recommend_pages(spark, root, out: str | None = None):
    """Recommendations for all identified users; their different pages are written to ``out`` once, as they are read several times."""
    out = out or work_dir(spark, "viewed-pages")
    R.viewed_pages(window_events(spark, root)).write.parquet(out)
    return R.recommend_pages(spark.read.parquet(out))


def regional_page_preferences(spark, root, out: str | None = None):
    """Pages that governorates favour; the views behind them are written to ``out`` once, as they are counted in four ways."""
    out = out or work_dir(spark, "regional-views")
    R.regional_views(window_events(spark, root), read_table(spark, root, "governorates")).write.parquet(out)
    return R.regional_page_preferences(spark.read.parquet(out))


def pages_leading_to_registration(spark, root, out: str | None = None):
    """From which titles visitors go on to register; moves between titles and the shares found on the way are written under ``out``."""
    out = out or work_dir(spark, "registration")
    J.title_moves(window_events(spark, root)).write.parquet(f"{out}/moves")
    return J.pages_leading_to_registration(spark.read.parquet(f"{out}/moves"), out)


def reading_journeys(spark, root, out: str | None = None):
    """Series of pages that many sessions follow; each session's different views are written under ``out`` once."""
    out = out or work_dir(spark, "journeys")
    J.viewed_in_sessions(window_events(spark, root)).write.parquet(f"{out}/views")
    return J.reading_journeys(spark.read.parquet(f"{out}/views"), out)


def audience_overlap(spark, root, out: str | None = None):
    """Shared users of all pairs of monthly channel audiences, from daily summaries stored under ``out``."""
    out = out or work_dir(spark, "audience-summaries")
    A.audience_summaries(window_events(spark, root)).write.parquet(out)
    return A.audience_overlap(spark.read.parquet(out))


def time_to_return(spark, root):
    return returning.time_to_return(returning.visitor_waits(window_events(spark, root), W.start_date, W.end_date))


def peak_concurrent_sessions(spark, root):
    return returning.peak_concurrent_sessions(sessionize_by_inactivity(spark, root))


def session_count_audit(spark, root):
    return C.session_count_audit(window_events(spark, root))


def report_window_comparison(spark, root, previous: ReportWindow = ReportWindow("20250903", "20250930"),
                             current: ReportWindow = ReportWindow("20251001", "20251028")):
    return C.report_window_comparison(window_events(spark, root, previous), window_events(spark, root, current))


# --- reference SQL (DuckDB) ----------------------------------------------------------
# Sessions and paths are stated with window functions over whole users and
# sessions, a formulation independent of the bucketed one the jobs use.

_EV = f"WITH ev AS ({FLAT_EVENTS_SQL})"
_DAY = "make_timestamp(event_timestamp)::DATE"

SESSIONIZE_BY_INACTIVITY_SQL = f"""{_EV},
d AS (SELECT DISTINCT * FROM ev WHERE user_pseudo_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR event_timestamp - lag(event_timestamp) OVER w > 1800000000 THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number FROM g)
SELECT user_pseudo_id, session_number::INTEGER AS session_number,
  make_timestamp(min(event_timestamp)) AS session_start, make_timestamp(max(event_timestamp)) AS session_end,
  count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  count(DISTINCT session_id) AS distinct_export_ids
FROM n GROUP BY 1, 2"""

_VIEWS = """SELECT DISTINCT * FROM ev WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL
  AND session_id IS NOT NULL AND page_title IS NOT NULL"""

PAGE_TRANSITIONS_SQL = f"""{_EV}, v AS ({_VIEWS}),
p AS (SELECT user_pseudo_id, session_id, page_title AS to_title,
        lag(page_title) OVER (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, page_title) AS from_title
      FROM v)
SELECT from_title, to_title, count(*) AS moves, count(DISTINCT (user_pseudo_id, session_id)) AS sessions
FROM p WHERE from_title IS NOT NULL GROUP BY 1, 2"""

LANDING_EXIT_PAGES_SQL = f"""{_EV}, v AS ({_VIEWS}),
s AS (SELECT user_pseudo_id, session_id, count(*) AS views,
        arg_min(page_title, (event_timestamp, page_title)) AS landing,
        arg_max(page_title, (event_timestamp, page_title)) AS exit
      FROM v GROUP BY 1, 2),
x AS (SELECT landing AS page_title, 1 AS l, 0 AS e, CASE WHEN views = 1 THEN 1 ELSE 0 END AS b FROM s
      UNION ALL SELECT exit, 0, 1, 0 FROM s)
SELECT page_title, sum(l)::BIGINT AS landings, sum(e)::BIGINT AS exits, sum(b)::BIGINT AS bounces
FROM x GROUP BY 1"""

KIOSK_TRAFFIC_SHARE_SQL = f"""{_EV},
u AS (SELECT {_DAY} AS activity_date, user_pseudo_id, count(*) AS events, count(DISTINCT session_id) AS sessions
      FROM ev GROUP BY 1, 2),
t AS (SELECT {_DAY} AS activity_date, count(*) AS n FROM ev GROUP BY 1)
SELECT u.activity_date, u.user_pseudo_id, u.events, u.events / t.n AS share, u.sessions
FROM u JOIN t USING (activity_date)
WHERE u.user_pseudo_id IS NOT NULL AND u.events / t.n >= 0.02"""

CONTENT_CATEGORY_TRENDS_SQL = f"""{_EV}
SELECT {_DAY} AS activity_date, {_content_case('page_title')} AS content_category,
  count(*) AS page_views, count(DISTINCT user_pseudo_id) AS viewers
FROM ev WHERE event_name = 'page_view' AND page_title IS NOT NULL
GROUP BY 1, 2"""

LANGUAGE_BREAKDOWN_SQL = f"""{_EV}
SELECT CASE WHEN lower(trim(split_part(language, '-', 1))) <> '' THEN lower(trim(split_part(language, '-', 1))) END
    AS language_code,
  count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL)
    AS sessions,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
  sum(coalesce(engagement_time_msec, 0)) / 60000 AS engagement_minutes
FROM ev GROUP BY 1"""

SEARCH_TERMS_SQL = """
SELECT search_term, count(*) AS searches, count(DISTINCT user_pseudo_id) AS searchers FROM (
  SELECT trim(list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value) AS search_term,
    user_pseudo_id
  FROM site_events WHERE event_name = 'view_search_results')
WHERE search_term IS NOT NULL AND search_term <> ''
GROUP BY 1"""

FILE_DOWNLOADS_SQL = f"""
SELECT file_name, content_category, count(*) AS downloads, count(DISTINCT user_pseudo_id) AS users FROM (
  SELECT list_filter(event_params, lambda p: p.key = 'file_name')[1].value.string_value AS file_name,
    CASE WHEN t IS NOT NULL THEN {_content_case('t')} END AS content_category, user_pseudo_id
  FROM (SELECT *, list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS t
        FROM site_events WHERE event_name = 'file_download'))
GROUP BY 1, 2"""

TIME_TO_RETURN_SQL = f"""{_EV},
c AS (SELECT user_pseudo_id, event_timestamp, {_DAY} AS day,
        CASE WHEN acquisition_source IS NOT NULL THEN {_channel_case('acquisition_source', 'acquisition_medium')} END AS g
      FROM ev WHERE event_name = 'first_visit' AND user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, g AS channel_group, day FROM c
      QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, g NULLS LAST) = 1),
s AS (SELECT user_pseudo_id, {_DAY} AS day FROM ev WHERE event_name = 'session_start'),
w AS (SELECT f.user_pseudo_id, channel_group, min(s.day) IS NOT NULL AS back,
        date_diff('day', f.day, coalesce(min(s.day), DATE '{W.end_date}')) AS days
      FROM f LEFT JOIN s ON f.user_pseudo_id = s.user_pseudo_id AND s.day > f.day AND s.day <= DATE '{W.end_date}'
      WHERE f.day >= DATE '{W.start_date}' AND f.day < DATE '{W.end_date}' GROUP BY f.user_pseudo_id, channel_group, f.day),
r AS (SELECT DISTINCT channel_group, days AS day FROM w WHERE back),
t AS (SELECT r.channel_group, r.day, count(*) AS at_risk, count(*) FILTER (WHERE w.back AND w.days = r.day) AS returned
      FROM r JOIN w ON r.channel_group IS NOT DISTINCT FROM w.channel_group AND w.days >= r.day GROUP BY 1, 2)
SELECT channel_group, day::INTEGER AS day, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY channel_group ORDER BY day) AS not_returned_share FROM t"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH s AS (SELECT session_start AS a, session_end AS b FROM ({SESSIONIZE_BY_INACTIVITY_SQL})),
h AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour_start FROM s),
i AS (SELECT DISTINCT hour_start, greatest(a, hour_start) AS t FROM h),
n AS (SELECT i.hour_start, i.t, count(*) AS n FROM i JOIN h ON h.hour_start = i.hour_start AND h.a <= i.t AND h.b >= i.t GROUP BY 1, 2)
SELECT hour_start, (SELECT count(*) FROM h WHERE h.hour_start = n.hour_start) AS open_sessions, max(n) AS peak_sessions,
  arg_min(t, (-n, t)) AS peak_at
FROM n GROUP BY hour_start"""

AUDIENCE_OVERLAP_SQL = f"""{_EV},
u AS (SELECT DISTINCT date_trunc('month', event_date)::DATE AS month,
        {_channel_case('acquisition_source', 'acquisition_medium')} AS channel, user_pseudo_id AS u
      FROM ev WHERE event_date IS NOT NULL AND acquisition_source IS NOT NULL AND user_pseudo_id IS NOT NULL),
g AS (SELECT month, channel, list(u) AS users FROM u GROUP BY 1, 2)
SELECT a.month AS month_a, a.channel AS channel_a, b.month AS month_b, b.channel AS channel_b,
  len(a.users) AS users_a, len(b.users) AS users_b, len(list_intersect(a.users, b.users)) AS shared,
  len(a.users) + len(b.users) - len(list_intersect(a.users, b.users)) AS combined
FROM g a JOIN g b ON (a.month, a.channel) < (b.month, b.channel)"""

RECOMMEND_PAGES_SQL = f"""{_EV},
v AS (SELECT DISTINCT user_pseudo_id AS u, regexp_extract(page_url, '^[^?#]*') AS p FROM ev
      WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND page_url IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM v GROUP BY p),
b AS (SELECT a.p, b.p AS q, count(*) AS both_viewed FROM v a JOIN v b USING (u) WHERE a.p <> b.p GROUP BY 1, 2),
s AS (SELECT b.p, b.q, floor(both_viewed / sqrt(x.n::DOUBLE * y.n) * 1000000 + 0.5)::BIGINT AS sim
      FROM b JOIN n x ON b.p = x.p JOIN n y ON b.q = y.p),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY p ORDER BY sim DESC, q) <= 20),
c AS (SELECT v.u, k.q AS page, sum(k.sim) AS score FROM v JOIN k USING (p)
      WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.u = v.u AND w.p = k.q) GROUP BY 1, 2)
SELECT u AS user_pseudo_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, page)::INTEGER AS rank, page,
  score / 1000000 AS score
FROM c WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY u ORDER BY score DESC, page) <= 10"""

# Each session is followed from left to right, with the earliest end of every series.
_JOURNEY_STEPS = "".join(f""",
s{n} AS (SELECT s{n - 1}.* EXCLUDE (t), v.page AS page_{n}, min(v.t) AS t FROM s{n - 1} JOIN v USING (u, s)
         WHERE v.t > s{n - 1}.t AND v.page NOT IN ({", ".join(f"page_{i}" for i in range(1, n))}) GROUP BY ALL)""" for n in (2, 3, 4))
READING_JOURNEYS_SQL = f"""{_EV},
v AS (SELECT DISTINCT user_pseudo_id AS u, session_id AS s, regexp_extract(page_url, '^[^?#]*') AS page,
        (event_timestamp, regexp_extract(page_url, '^[^?#]*')) AS t FROM ev
      WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND page_url IS NOT NULL),
s1 AS (SELECT u, s, page AS page_1, min(t) AS t FROM v GROUP BY ALL){_JOURNEY_STEPS},
j AS (SELECT page_1, page_2, NULL AS page_3, NULL AS page_4 FROM s2 UNION ALL SELECT page_1, page_2, page_3, NULL FROM s3
      UNION ALL SELECT page_1, page_2, page_3, page_4 FROM s4)
SELECT *, count(*) AS sessions, count(*) / (SELECT count(DISTINCT (u, s)) FROM v) * 100 AS share
FROM j GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(DISTINCT (u, s)) FROM v)"""

REGIONAL_PAGE_PREFERENCES_SQL = f"""{_EV},
v AS (SELECT gov_id, regexp_extract(page_url, '^[^?#]*') AS page, user_pseudo_id AS u FROM ev JOIN governorates ON region = web_region
      WHERE event_name = 'page_view' AND country = 'Egypt' AND user_pseudo_id IS NOT NULL AND page_url IS NOT NULL),
p AS (SELECT gov_id, page, count(*) AS views, count(DISTINCT u) AS viewers,
        count(DISTINCT u) / (SELECT count(DISTINCT u) FROM v w WHERE w.gov_id = v.gov_id) AS local_share,
        (SELECT count(DISTINCT u) FROM v w WHERE w.page = v.page) / (SELECT count(DISTINCT u) FROM v) AS national_share
      FROM v GROUP BY gov_id, page)
SELECT *, local_share / national_share AS preference FROM p WHERE views > 10"""

_PAIR = "(user_pseudo_id, session_id)"
_AUDITED = [
    ("content_performance", "event_name = 'page_view' AND page_title IS NOT NULL", "page_title", "page_url", "NULL"),
    ("acquisition_analysis", "acquisition_source IS NOT NULL", "acquisition_source", "acquisition_medium",
     "campaign_name"),
    ("technology_stack", "device_category IS NOT NULL", "device_category", "operating_system", "browser"),
    ("report_time_of_day", "event_name IN ('session_start', 'page_view', 'user_engagement')",
     "(dayofweek(make_timestamp(event_timestamp)) + 1)::VARCHAR", "hour(make_timestamp(event_timestamp))::VARCHAR",
     "NULL"),
    ("report_data_quality", "true", "NULL", "NULL", "NULL"),
]
SESSION_COUNT_AUDIT_SQL = f"{_EV}, counts AS (" + " UNION ALL ".join(f"""
SELECT '{report}' AS report, {k1}::VARCHAR AS key_1, {k2}::VARCHAR AS key_2, {k3}::VARCHAR AS key_3,
  count(DISTINCT session_id) AS reported_sessions,
  count(DISTINCT {_PAIR}) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL) AS user_sessions
FROM ev WHERE {counted} GROUP BY ALL""" for report, counted, k1, k2, k3 in _AUDITED) + """)
SELECT *, user_sessions - reported_sessions AS difference FROM counts"""
