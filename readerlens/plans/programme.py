"""Programme jobs over the enrolment tables (and, for one, the web events).

Each job takes ``(spark, root)`` where ``root`` holds the tables as
``<table>.parquet``.  Jobs that produce cleaned tables write them, with their
review or quarantine tables, to an output folder (by default a fresh folder
under the checkpoint folder) and return the cleaned table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.operators import programme as P
from readerlens.plans.site import FLAT_EVENTS_SQL, window_events
from readerlens.sources.tables import read_table
from readerlens.sources.workdir import work_dir


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _clean(spark, root) -> DataFrame:
    return P.clean_students(_t(spark, root, "students"), _t(spark, root, "governorates"))


def write_clean_students(spark: SparkSession, root: str, out: str) -> str:
    """Write ``out/students`` (cleaned) and ``out/unresolved_governorates`` (for review)."""
    students, govs = _t(spark, root, "students"), _t(spark, root, "governorates")
    P.clean_students(students, govs).write.mode("overwrite").parquet(f"{out}/students")
    P.unresolved_governorates(students, govs).write.mode("overwrite").parquet(f"{out}/unresolved_governorates")
    return f"{out}/students"


def clean_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "clean-students")
    return spark.read.parquet(write_clean_students(spark, root, out))


def program_kpis(spark, root):
    return P.program_kpis(_t(spark, root, "students"), _t(spark, root, "educators"),
                          _t(spark, root, "institutions"))


def regional_participation(spark, root):
    return P.regional_participation(_clean(spark, root))


def stage_distribution(spark, root):
    return P.stage_distribution(_clean(spark, root), _t(spark, root, "educators"))


def facilitator_ratio(spark, root):
    return P.facilitator_ratio(_clean(spark, root), _t(spark, root, "educators"), _t(spark, root, "institutions"))


def material_access_gaps(spark, root):
    return P.material_access_gaps(_clean(spark, root), _t(spark, root, "distributions"),
                                  _t(spark, root, "institutions"))


def seasonal_participation(spark, root):
    return P.seasonal_participation(_t(spark, root, "reading_activities"))


def write_clean_reading_activities(spark: SparkSession, root: str, out: str) -> str:
    """Write ``out/activities`` (all distinct activities, flagged) and ``out/quarantine``
    (those of unknown students or implausible length)."""
    cleaned = P.clean_reading_activities(_t(spark, root, "reading_activities"), _t(spark, root, "students"))
    cleaned.write.mode("overwrite").parquet(f"{out}/activities")
    written = spark.read.parquet(f"{out}/activities")
    written.where(~F.col("known") | ~F.col("plausible")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return f"{out}/activities"


def clean_reading_activities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "clean-activities")
    return spark.read.parquet(write_clean_reading_activities(spark, root, out))


def institution_book_balance(spark, root):
    return P.institution_book_balance(_t(spark, root, "distributions"))


def regional_web_vs_enrolment(spark, root):
    govs = _t(spark, root, "governorates")
    return P.regional_web_vs_enrolment(window_events(spark, root), govs, P.regional_participation(_clean(spark, root)))


# --- reference SQL (DuckDB) ----------------------------------------------------------

def _place(col: str) -> str:
    t = f"regexp_replace(lower(trim({col})), '\\s+governorate$', '')"
    return f"trim(replace(replace(replace({t}, 'أ', 'ا'), 'إ', 'ا'), 'آ', 'ا'))"


def _stage(col: str) -> str:
    whens = " ".join(f"WHEN lower(trim({col})) = '{s.lower()}' THEN '{s}'" for s in P.STAGES)
    return f"CASE {whens} END"


def _agreed(col: str) -> str:
    return f"CASE WHEN count(DISTINCT {col}) = 1 THEN max({col}) END"


_NAMES = f"""SELECT DISTINCT {_place('gov_name')} AS k, gov_id FROM governorates
  UNION SELECT DISTINCT {_place('gov_name_ar')} AS k, gov_id FROM governorates"""

CLEAN_STUDENTS_SELECT = f"""
  SELECT student_id, {_agreed('institution_id')} AS institution_id, {_agreed('gov_id')} AS gov_id,
    {_agreed('stage')} AS stage, {_agreed('grade')} AS grade, {_agreed('gender')} AS gender,
    bool_or(registered) AS registered, count(DISTINCT institution_id) > 1 AS moved
  FROM (SELECT s.student_id, s.institution_id, n.gov_id, {_stage('s.stage')} AS stage, s.grade,
          upper(s.gender) AS gender, s.registered
        FROM students s LEFT JOIN ({_NAMES}) n ON {_place('s.governorate')} = n.k)
  GROUP BY student_id"""

CLEAN_STUDENTS_SQL = CLEAN_STUDENTS_SELECT

PROGRAM_KPIS_SQL = """
SELECT count(DISTINCT student_id) AS enrolled_students,
  count(DISTINCT student_id) FILTER (WHERE registered) AS participants,
  count(DISTINCT student_id) FILTER (WHERE registered)::DOUBLE / nullif(count(DISTINCT student_id), 0) * 100
    AS registration_rate,
  (SELECT count(DISTINCT institution_id) FROM institutions) AS institutions,
  (SELECT count(DISTINCT educator_id) FROM educators) AS educators
FROM students"""

_REGIONAL = f"""
  SELECT gov_id, count(*) AS students, count(*) FILTER (WHERE registered) AS participants,
    (count(*) FILTER (WHERE registered))::DOUBLE / count(*) * 100 AS rate
  FROM ({CLEAN_STUDENTS_SELECT}) GROUP BY gov_id"""

REGIONAL_PARTICIPATION_SQL = f"""
SELECT gov_id, students, participants, rate,
  dense_rank() OVER (ORDER BY participants DESC)::INTEGER AS rank_by_participants,
  dense_rank() OVER (ORDER BY rate DESC)::INTEGER AS rank_by_rate
FROM ({_REGIONAL})"""

_EDUCATORS = f"""SELECT educator_id, any_value(institution_id) AS institution_id,
    {_stage('any_value(stage)')} AS stage
  FROM (SELECT DISTINCT educator_id, institution_id, stage FROM educators) GROUP BY educator_id"""

STAGE_DISTRIBUTION_SQL = f"""
WITH p AS (
  SELECT 'student' AS population, coalesce(stage, 'Other') AS stage FROM ({CLEAN_STUDENTS_SELECT})
  UNION ALL
  SELECT 'educator', coalesce(stage, 'Other') FROM ({_EDUCATORS}))
SELECT population, stage, count(*) AS people,
  count(*) / sum(count(*)) OVER (PARTITION BY population) * 100 AS share
FROM p GROUP BY population, stage"""

FACILITATOR_RATIO_SQL = f"""
WITH s AS (SELECT gov_id, stage, count(*) AS students FROM ({CLEAN_STUDENTS_SELECT}) GROUP BY ALL),
e AS (SELECT i.gov_id, ed.stage, count(*) AS educators
      FROM ({_EDUCATORS}) ed LEFT JOIN institutions i ON ed.institution_id = i.institution_id GROUP BY ALL)
SELECT coalesce(s.gov_id, e.gov_id) AS gov_id, CASE WHEN s.students IS NOT NULL THEN s.stage ELSE e.stage END AS stage,
  coalesce(s.students, 0) AS students, coalesce(e.educators, 0) AS educators,
  coalesce(s.students, 0)::DOUBLE / nullif(coalesce(e.educators, 0), 0) AS students_per_educator
FROM s FULL JOIN e ON s.gov_id IS NOT DISTINCT FROM e.gov_id AND s.stage IS NOT DISTINCT FROM e.stage"""

_MOVED = "SELECT * FROM distributions WHERE status IN ('delivered', 'returned') AND copies IS NOT NULL"

MATERIAL_ACCESS_GAPS_SQL = f"""
WITH st AS ({CLEAN_STUDENTS_SELECT}),
s AS (SELECT gov_id, stage, count(*) AS students FROM st GROUP BY ALL),
c AS (SELECT i.gov_id, d.stage, sum(d.copies) AS copies
      FROM ({_MOVED}) d LEFT JOIN institutions i ON d.institution_id = i.institution_id GROUP BY ALL),
o AS (SELECT (SELECT sum(copies) FROM ({_MOVED}))::DOUBLE / (SELECT count(*) FROM st) AS overall)
SELECT s.gov_id, s.stage, s.students, coalesce(c.copies, 0)::BIGINT AS copies,
  coalesce(c.copies, 0)::DOUBLE / s.students AS copies_per_student,
  coalesce(c.copies, 0)::DOUBLE / s.students < (SELECT overall FROM o) AS below_overall
FROM s LEFT JOIN c ON s.gov_id = c.gov_id AND s.stage = c.stage"""

SEASONAL_PARTICIPATION_SQL = """
SELECT year(activity_date)::INTEGER AS year, month(activity_date)::INTEGER AS month,
  count(DISTINCT activity_id) AS activities, count(DISTINCT student_id) AS participants,
  sum(minutes)::BIGINT AS minutes
FROM (SELECT DISTINCT * FROM reading_activities) GROUP BY 1, 2"""

CLEAN_READING_ACTIVITIES_SQL = """
SELECT a.activity_id, a.student_id, a.activity_date, a.kind, a.minutes, lower(a.channel) AS channel,
  a.recorded_at, a.student_id IN (SELECT student_id FROM students) AS known,
  (a.minutes IS NULL OR a.minutes BETWEEN 1 AND 600) AS plausible
FROM (SELECT DISTINCT * FROM reading_activities) a"""

INSTITUTION_BOOK_BALANCE_SQL = f"""
SELECT institution_id, book_title,
  coalesce(sum(copies) FILTER (WHERE status = 'delivered'), 0)::BIGINT AS delivered,
  (-coalesce(sum(copies) FILTER (WHERE status = 'returned'), 0))::BIGINT AS returned,
  (coalesce(sum(copies) FILTER (WHERE status = 'delivered'), 0)
   + coalesce(sum(copies) FILTER (WHERE status = 'returned'), 0))::BIGINT AS net,
  count(*) AS shipments
FROM ({_MOVED}) GROUP BY institution_id, book_title"""

REGIONAL_WEB_VS_ENROLMENT_SQL = f"""
WITH ev AS ({FLAT_EVENTS_SQL}),
w AS (SELECT g.gov_id, count(DISTINCT ev.user_pseudo_id) AS web_users
      FROM ev JOIN governorates g ON ev.region = g.web_region WHERE ev.country = 'Egypt' GROUP BY g.gov_id),
r AS ({_REGIONAL})
SELECT g.gov_id, g.gov_name, coalesce(w.web_users, 0) AS web_users, coalesce(r.participants, 0) AS participants,
  coalesce(w.web_users, 0)::DOUBLE / nullif(coalesce(r.participants, 0), 0) AS web_users_per_participant
FROM governorates g LEFT JOIN w ON g.gov_id = w.gov_id LEFT JOIN r ON g.gov_id = r.gov_id"""
