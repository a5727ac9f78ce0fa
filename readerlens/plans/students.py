"""Jobs about the programme's students, readers and institutions.

Each takes ``(spark, root)`` where ``root`` holds the tables as
``<table>.parquet``.  Jobs that write tables take an output folder, by default
a fresh one under the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.operators import effectiveness as E
from readerlens.operators import institutions as I
from readerlens.operators import participation_model as M
from readerlens.operators import programme as P
from readerlens.operators import reading_habits as H
from readerlens.operators import record_audit as A
from readerlens.operators import sign_ins as S
from readerlens.operators.unusual_days import unusual_reading_days as mark_unusual_days
from readerlens.plans.programme import CLEAN_STUDENTS_SELECT
from readerlens.plans.site import FLAT_EVENTS_SQL, window_events
from readerlens.sources.tables import read_table, table_path
from readerlens.sources.workdir import work_dir
from readerlens.streaming import participation


def _students(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_students(read_table(spark, root, "students"), read_table(spark, root, "governorates"))


def _activities(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_reading_activities(read_table(spark, root, "reading_activities"), read_table(spark, root, "students"))


def educator_involvement(spark: SparkSession, root: str) -> DataFrame:
    return I.educator_involvement(read_table(spark, root, "educators"), read_table(spark, root, "institutions"))


def institution_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return I.institution_scorecard(
        read_table(spark, root, "institutions"), _students(spark, root), read_table(spark, root, "educators"),
        read_table(spark, root, "reading_activities"), read_table(spark, root, "distributions"))


def plan_book_transfers(spark: SparkSession, root: str) -> DataFrame:
    return I.plan_book_transfers(read_table(spark, root, "institutions"), _students(spark, root),
                                 read_table(spark, root, "distributions"))


def student_reading_habits(spark: SparkSession, root: str) -> DataFrame:
    return H.student_reading_habits(_activities(spark, root))


def monthly_reader_return(spark: SparkSession, root: str) -> DataFrame:
    return H.monthly_reader_return(_activities(spark, root), _students(spark, root))


def student_web_engagement(spark: SparkSession, root: str) -> DataFrame:
    return S.student_web_engagement(window_events(spark, root), read_table(spark, root, "portal_logins"))


def campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    return S.campaign_conversion(window_events(spark, root), read_table(spark, root, "portal_logins"),
                                 _students(spark, root), read_table(spark, root, "reading_activities"))


def build_student_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write ``out/profiles``, one row per student, and ``out/review``, the activity
    of student ids that aren't enrolled; return the profiles."""
    out = out or work_dir(spark, "student-profiles")
    S.student_activity(_activities(spark, root), student_web_engagement(spark, root)).write.mode(
        "overwrite").parquet(f"{out}/activity")
    activity, students = spark.read.parquet(f"{out}/activity"), _students(spark, root)
    S.student_profiles(students, activity).write.mode("overwrite").parquet(f"{out}/profiles")
    activity.join(students, "student_id", "left_anti").write.mode("overwrite").parquet(f"{out}/review")
    return spark.read.parquet(f"{out}/profiles")


def predict_participation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the model's features to ``out/features`` and return every student's probability of joining."""
    out = out or work_dir(spark, "participation-model")
    M.participation_features(_students(spark, root), read_table(spark, root, "institutions"),
                             institution_scorecard(spark, root)).write.mode("overwrite").parquet(f"{out}/features")
    return M.predict_participation(spark.read.parquet(f"{out}/features"))


def unusual_reading_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unusual days of each governorate; its daily activities are written to ``out`` once, as they are read several times."""
    out = out or work_dir(spark, "daily-reading")
    participation.reading_participation(read_table(spark, root, "reading_activities"), _students(spark, root)).write.parquet(out)
    return mark_unusual_days(spark.read.parquet(out))


def educator_training_effect(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reading before and after educators were trained; daily reading per institution is written to ``out`` once."""
    out = out or work_dir(spark, "institution-reading")
    E.daily_reading(_activities(spark, root), _students(spark, root), read_table(spark, root, "institutions"),
                    read_table(spark, root, "educators")).write.parquet(out)
    days = _activities(spark, root).where("known").agg(F.min("activity_date"), F.max("activity_date")).first()
    return E.educator_training_effect(spark.read.parquet(out), *days)


def assign_model_institutions(spark: SparkSession, root: str) -> DataFrame:
    return E.assign_model_institutions(read_table(spark, root, "institutions"), _students(spark, root))


def audit_programme_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Figures about every table of records; rows that refer to nothing are written to ``out/<table>`` for review."""
    out = out or work_dir(spark, "records-for-review")
    figures = []
    for name, reference in A.REFERENCES.items():
        rows = read_table(spark, root, name)
        if reference:
            column, referred = reference
            A.dangling_rows(rows, column, read_table(spark, root, referred)).write.parquet(f"{out}/{name}")
            figures.append(A.audit_records(name, rows, column, spark.read.schema(rows.schema).parquet(f"{out}/{name}")))
        else:
            figures.append(A.audit_records(name, rows))
    return reduce(DataFrame.union, figures)


def stream_reading_participation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream over the activities present now; a later run with the same
    ``out`` picks up new files only."""
    out = out or work_dir(spark, "reading-participation")
    participation.run_reading_participation(
        spark, table_path(root, "reading_activities"), _students(spark, root), out).awaitTermination()
    return participation.result(spark, out)


# --- reference SQL (DuckDB) ----------------------------------------------------------

_STAGE = """(SELECT max(s) FROM (VALUES ('Primary'), ('Intermediate'), ('Secondary'), ('Technical')) v(s)
    WHERE lower(s) = lower(trim(e.stage)))"""

EDUCATOR_INVOLVEMENT_SQL = f"""
SELECT i.gov_id, {_STAGE} AS stage, lower(trim(e.role)) AS role, count(*) AS educators,
  count(*) FILTER (WHERE trained) AS trained, count(*) FILTER (WHERE trained IS NULL) AS unknown,
  100 * count(*) FILTER (WHERE trained) / nullif(count(trained), 0) AS trained_share
FROM (SELECT DISTINCT * FROM educators) e LEFT JOIN institutions i USING (institution_id)
GROUP BY ALL"""

INSTITUTION_SCORECARD_SQL = f"""
WITH s AS ({CLEAN_STUDENTS_SELECT}),
figures AS (SELECT i.institution_id, i.gov_id, i.stage,
  (SELECT count(*) FROM s WHERE s.institution_id = i.institution_id) AS students,
  (SELECT count(*) FROM s WHERE s.institution_id = i.institution_id AND registered) AS participants,
  (SELECT count(DISTINCT educator_id) FROM educators e WHERE e.institution_id = i.institution_id) AS educators,
  (SELECT count(DISTINCT educator_id) FROM educators e WHERE e.institution_id = i.institution_id AND trained)
    AS trained_educators,
  (SELECT count(DISTINCT activity_id) FROM reading_activities a JOIN s USING (student_id)
   WHERE s.institution_id = i.institution_id AND registered) AS activities,
  (SELECT coalesce(sum(copies), 0)::BIGINT FROM distributions d
   WHERE d.institution_id = i.institution_id AND status IN ('delivered', 'returned')) AS net_copies
  FROM institutions i)
SELECT institution_id, gov_id, stage, students, participants, participants / nullif(students, 0) * 100 AS participation_rate,
  educators, trained_educators, activities, activities / nullif(participants, 0) AS activities_per_participant,
  net_copies, net_copies / nullif(students, 0) AS copies_per_student
FROM figures"""

_READ = """SELECT DISTINCT activity_id, student_id, datetrunc('month', activity_date)::DATE AS month
  FROM reading_activities WHERE student_id IN (SELECT student_id FROM students)"""

STUDENT_READING_HABITS_SQL = f"""
WITH RECURSIVE a AS ({_READ}), m AS (SELECT DISTINCT student_id, month FROM a),
runs AS (SELECT student_id, month, 1 AS length FROM m
  UNION ALL SELECT m.student_id, m.month, length + 1 FROM runs r JOIN m
    ON m.student_id = r.student_id AND m.month = (r.month + INTERVAL 1 MONTH)::DATE)
SELECT student_id, count(*) AS activities, count(DISTINCT month) AS active_months, min(month) AS first_month,
  max(month) AS last_month, any_value(longest)::BIGINT AS longest_run
FROM a JOIN (SELECT student_id, max(length) AS longest FROM runs GROUP BY 1) USING (student_id) GROUP BY student_id"""

MONTHLY_READER_RETURN_SQL = f"""
WITH a AS ({_READ}), m AS (SELECT DISTINCT student_id, month, gov_id FROM a JOIN ({CLEAN_STUDENTS_SELECT}) USING (student_id)),
f AS (SELECT *, NOT EXISTS (FROM m e WHERE e.student_id = m.student_id AND e.month < m.month) AS is_new,
    EXISTS (FROM m e WHERE e.student_id = m.student_id AND e.month = m.month + INTERVAL 1 MONTH) AS back FROM m)
SELECT month, gov_id, count(*) AS readers, count(*) FILTER (WHERE is_new) AS new_readers,
  CASE WHEN month < (SELECT max(month) FROM m) THEN count(*) FILTER (WHERE back) END AS returned,
  CASE WHEN month < (SELECT max(month) FROM m) THEN count(*) FILTER (WHERE back) / count(*) * 100 END AS return_rate
FROM f GROUP BY month, gov_id"""

STUDENT_WEB_ENGAGEMENT_SQL = f"""
WITH ev AS ({FLAT_EVENTS_SQL}), numbered AS (SELECT *, row_number() OVER () AS n,
    CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
      THEN min(event_timestamp) OVER (PARTITION BY user_pseudo_id, session_id) END AS started FROM ev),
owner AS (SELECT n, arg_max(l.student_id, (epoch_us(l.logged_in_at), l.login_id)) AS student_id
  FROM numbered e JOIN portal_logins l ON l.user_pseudo_id = e.user_pseudo_id
    AND epoch_us(l.logged_in_at) BETWEEN e.started AND e.event_timestamp GROUP BY n)
SELECT student_id, count(*) AS events,
  count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE started IS NOT NULL) AS sessions,
  count(*) FILTER (WHERE event_name = 'page_view') AS page_views, count(DISTINCT page_title) AS titles,
  sum(coalesce(engagement_time_msec, 0)) / 60000 AS engagement_minutes
FROM numbered LEFT JOIN owner USING (n) GROUP BY student_id"""

STREAM_READING_PARTICIPATION_SQL = f"""
SELECT activity_date, gov_id, count(*) AS activities, count(DISTINCT a.student_id) AS participants,
  coalesce(sum(minutes) FILTER (WHERE minutes BETWEEN 1 AND 600), 0)::BIGINT AS minutes
FROM (SELECT DISTINCT activity_id, student_id, activity_date, minutes FROM reading_activities) a
LEFT JOIN ({CLEAN_STUDENTS_SELECT}) s ON s.student_id = a.student_id
GROUP BY ALL"""

UNUSUAL_READING_DAYS_SQL = f"""
WITH p AS (SELECT activity_date, gov_id, activities FROM ({STREAM_READING_PARTICIPATION_SQL})),
c AS (SELECT g.gov_id, d::DATE AS activity_date FROM (SELECT DISTINCT gov_id FROM p) g,
        (SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)) AS d FROM p)),
a AS (SELECT c.*, coalesce(p.activities, 0) AS activities FROM c LEFT JOIN p
      ON c.activity_date = p.activity_date AND c.gov_id IS NOT DISTINCT FROM p.gov_id),
t AS (SELECT *, median(activities) OVER (PARTITION BY gov_id ORDER BY activity_date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)::DOUBLE AS trend
      FROM a),
e AS (SELECT *, trend * coalesce(median(CASE WHEN trend > 0 THEN activities / trend END)
                                 OVER (PARTITION BY gov_id, dayofweek(activity_date)), 0) AS expected FROM t),
r AS (SELECT *, round(sqrt(activities) - sqrt(expected), 6) AS rest FROM e),
m AS (SELECT *, abs(rest - median(rest) OVER (PARTITION BY gov_id)) AS distance FROM r)
SELECT gov_id, activity_date, activities, expected,
  distance > 2 AND distance > 5 * median(distance) OVER (PARTITION BY gov_id) AS unusual FROM m"""


AUDIT_PROGRAMME_RECORDS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS total_rows, (SELECT count(DISTINCT {key}) FROM {name}) AS ids,
  (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1 HAVING count(*) > 1)) AS conflicting_ids,
  (SELECT count(*) FROM {name} WHERE {link[0]} IS NULL) AS unlinked_rows,
  (SELECT count(*) FROM {name} WHERE {link[0]} NOT IN (SELECT {link[0]} FROM {link[1]} WHERE {link[0]} IS NOT NULL)) AS dangling_rows"""
    for name, key, link in [
        ("governorates", "gov_id", ("gov_id", "governorates")), ("institutions", "institution_id", ("gov_id", "governorates")),
        ("students", "student_id", ("institution_id", "institutions")), ("educators", "educator_id", ("institution_id", "institutions")),
        ("distributions", "shipment_id", ("institution_id", "institutions")),
        ("reading_activities", "activity_id", ("student_id", "students")), ("portal_logins", "login_id", ("student_id", "students"))])

ASSIGN_MODEL_INSTITUTIONS_SQL = f"""
WITH r AS (SELECT institution_id, kind, i.stage, count(*) AS students, count(*) FILTER (WHERE registered) AS participants
  FROM institutions i JOIN ({CLEAN_STUDENTS_SELECT}) s USING (institution_id) GROUP BY ALL),
p AS (SELECT *, participants / students * 100 AS rate,
        participants * (SELECT sum(students) FROM r) - students * (SELECT sum(participants) FROM r) AS ahead FROM r)
SELECT a.institution_id, a.students, a.rate AS participation_rate, b.institution_id AS model_id, b.students AS model_students, b.rate AS model_rate
FROM p a LEFT JOIN p b ON b.ahead > 0 AND a.kind IS NOT DISTINCT FROM b.kind AND a.stage IS NOT DISTINCT FROM b.stage
WHERE a.ahead < 0
QUALIFY row_number() OVER (PARTITION BY a.institution_id ORDER BY abs(a.students - b.students), b.rate DESC, b.institution_id) = 1"""

EDUCATOR_TRAINING_EFFECT_SQL = f"""
WITH a AS (SELECT s.institution_id, r.activity_date AS d FROM (SELECT DISTINCT * FROM reading_activities) r JOIN ({CLEAN_STUDENTS_SELECT}) s USING (student_id)),
t AS (SELECT institution_id, (SELECT min(trained_on) FROM educators e WHERE e.institution_id = i.institution_id AND trained) AS f FROM institutions i),
b AS (SELECT t.institution_id, t.f, a.d FROM t LEFT JOIN a USING (institution_id)),
w AS (SELECT * FROM t WHERE f - 90 >= (SELECT min(d) FROM a) AND f + 89 <= (SELECT max(d) FROM a)),
c AS (SELECT w.institution_id, w.f AS first_trained,
  (SELECT count(*) FROM b WHERE b.institution_id = w.institution_id AND d BETWEEN w.f - 90 AND w.f - 1) AS activities_before,
  (SELECT count(*) FROM b WHERE b.institution_id = w.institution_id AND d BETWEEN w.f AND w.f + 89) AS activities_after,
  (SELECT count(*) FROM t WHERE t.f IS NULL OR t.f > w.f + 89) AS peers,
  (SELECT count(*) FROM b WHERE (b.f IS NULL OR b.f > w.f + 89) AND d BETWEEN w.f - 90 AND w.f - 1) AS peer_before,
  (SELECT count(*) FROM b WHERE (b.f IS NULL OR b.f > w.f + 89) AND d BETWEEN w.f AND w.f + 89) AS peer_after FROM w)
SELECT *, activities_after / nullif(activities_before, 0) / nullif(peer_after / nullif(peer_before, 0), 0) AS effect FROM c"""
