"""What the record tables say about each patient over time: therapies, visits and what preceded them, conditions, costs.

Every function takes a session and the folder of the record tables and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.expressions import count_true
from tableprofile.functions.times import DAY, as_time, day_number, is_moment, seconds
from tableprofile.operators.intervals import merge_intervals, sums_before
from tableprofile.operators.numbering import number_within
from tableprofile.sources.files import stored
from tableprofile.sources.tables import RECORD_TABLES, load_table

# A number as the exports write it, without white space around it.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
ZERO = r"^[+-]?(0+[.]?0*|[.]0+)\z"


def _as_text(unix_seconds: Column) -> Column:
    """A time as the tables write it, whatever the session's time zone."""
    days, rest = F.floor(unix_seconds / DAY), F.pmod(unix_seconds, F.lit(DAY))
    clock = F.format_string("T%02d:%02d:%02dZ", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), clock)


def therapy_spans(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Each patient's prescriptions of a drug joined into continuous therapies.

    Prescriptions belong together if at most ``gap_days`` lie between the end of one
    and the start of the other. A therapy without end has no ``span_stop``. Repeated
    rows count once; rows with an unreadable time, or that end before they start, are left out.
    """
    start, stop = seconds(F.col("START")), seconds(F.col("STOP"))
    rows = (load_table(spark, tables_dir, "medications")
            .where(as_time(F.col("START")).isNotNull() & (F.col("STOP").isNull() | (as_time(F.col("STOP")).isNotNull() & (stop >= start)))).distinct())
    spans = merge_intervals(rows, ["PATIENT", "DESCRIPTION"], start, stop, gap=gap_days * DAY)
    return spans.select("PATIENT", "DESCRIPTION", _as_text(F.col("start")).alias("span_start"),
                        _as_text(F.col("stop")).alias("span_stop"), F.col("n").alias("n_prescriptions"))


# Slices of time in which a patient's events are sorted.
SLICE = 30 * DAY


def _active(records: DataFrame, kind: str) -> DataFrame:
    """+1 where a patient's record of a description begins to count, -1 after its last day.

    Records of one description that overlap are joined first, so that it counts once.
    A stop without a date has ended.
    """
    begin, end = day_number(F.col("START")), day_number(F.col("STOP"))
    rows = records.where(F.col("DESCRIPTION").isNotNull() & is_moment(F.col("START")) & (F.col("STOP").isNull() | (end > begin)))
    spans = merge_intervals(rows.select("PATIENT", "DESCRIPTION", "START", "STOP"), ["PATIENT", "DESCRIPTION"], begin, end)
    changes = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).cast("long").alias("value")),
                                F.struct(F.col("stop").alias("day"), F.lit(-1).cast("long").alias("value")))).alias("c")
    return (spans.select("PATIENT", changes).where("c.day IS NOT NULL")
            .select("PATIENT", F.lit(kind).alias("kind"), (F.col("c.day") * DAY).alias("at"), "c.value"))


ACUTE_VISITS_SQL = """WITH v AS (SELECT Id, PATIENT, START, try_cast(START AS TIMESTAMP) AS t,
                   lower(ENCOUNTERCLASS) IN ('emergency', 'urgentcare') AS acute FROM encounters),
     held AS (SELECT 'c' AS kind, PATIENT, DESCRIPTION, START[1:10] AS first, STOP IS NULL AS lasts, STOP[1:10] AS last FROM conditions
              UNION ALL SELECT 'm', PATIENT, DESCRIPTION, START[1:10], STOP IS NULL, STOP[1:10] FROM medications)
SELECT Id, PATIENT, START,
       (SELECT count(*) FROM v b WHERE b.PATIENT = a.PATIENT AND b.t < a.t AND b.t >= a.t - INTERVAL 365 DAY) AS n_year,
       (SELECT count(*) FROM v b WHERE b.PATIENT = a.PATIENT AND b.acute AND b.t < a.t AND b.t >= a.t - INTERVAL 365 DAY) AS n_acute_year,
       (SELECT count(DISTINCT DESCRIPTION) FROM held h WHERE kind = 'c' AND h.PATIENT = a.PATIENT AND first < a.START[1:10]
               AND (lasts OR last >= a.START[1:10])) AS n_conditions,
       (SELECT count(DISTINCT DESCRIPTION) FROM held h WHERE kind = 'm' AND h.PATIENT = a.PATIENT AND first < a.START[1:10]
               AND (lasts OR last >= a.START[1:10])) AS n_medications,
       CASE WHEN (SELECT max(t) FROM v) - a.t >= INTERVAL 30 DAY THEN EXISTS (
            SELECT 1 FROM v b WHERE b.PATIENT = a.PATIENT AND b.acute AND b.t > a.t AND b.t <= a.t + INTERVAL 30 DAY) END AS returned
FROM v a WHERE acute AND t IS NOT NULL"""


def acute_visits(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Emergency and urgent care visits, with what was on record before each and whether the patient soon came back.

    ``n_year`` and ``n_acute_year`` count the patient's visits in the 365 days before;
    ``n_conditions`` and ``n_medications`` what was ongoing on the day. ``returned`` tells
    whether another acute visit starts within 30 days; it is NULL where the table ends before
    that is known. Columns of encounters named in ``keep`` are added. Rows without a
    real START are left out.
    """
    encounters = load_table(spark, tables_dir, "encounters").where(is_moment(F.col("START")))
    visits = encounters.select("Id", "PATIENT", "START", *keep, seconds(F.col("START")).alias("at"),
                               F.lower("ENCOUNTERCLASS").isin("emergency", "urgentcare").alias("acute"))
    acute = visits.where("acute")
    last = visits.agg(F.max("at")).first()[0]
    one = F.lit(1).cast("long").alias("value")
    events = reduce(DataFrame.unionByName, [
        visits.select("PATIENT", F.lit("visits").alias("kind"), "at", one), acute.select("PATIENT", F.lit("acute").alias("kind"), "at", one),
        _active(load_table(spark, tables_dir, "conditions"), "conditions"), _active(load_table(spark, tables_dir, "medications"), "medications")])
    at, day = F.col("at"), F.floor(F.col("at") / DAY) * DAY
    # Each figure is a sum of what came before some moments: those added less those taken away.
    asked = [("n_year", "visits", at, 1), ("n_year", "visits", at - 365 * DAY, -1),
             ("n_acute_year", "acute", at, 1), ("n_acute_year", "acute", at - 365 * DAY, -1),
             ("n_conditions", "conditions", day, 1), ("n_medications", "medications", day, 1),
             ("n_back", "acute", at + 30 * DAY + 1, 1), ("n_back", "acute", at + 1, -1)]
    points = acute.select("Id", "PATIENT", "START", *keep, F.col("at").alias("visit_at"), F.inline(F.array(*[F.struct(
        F.lit(name).alias("figure"), F.lit(kind).alias("kind"), moment.alias("at"), F.lit(sign).alias("sign")) for name, kind, moment, sign in asked])))
    sums = sums_before(events, points, ["PATIENT", "kind"], SLICE)
    figures = [F.sum(F.when(F.col("figure") == name, F.col("total") * F.col("sign")).otherwise(0)).alias(name)
               for name in dict.fromkeys(a[0] for a in asked)]
    return (sums.groupBy("Id", "PATIENT", "START", *keep, "visit_at").agg(*figures)
            .select("Id", "PATIENT", "START", "n_year", "n_acute_year", "n_conditions", "n_medications",
                    F.when(F.col("visit_at") + 30 * DAY <= F.lit(last), F.col("n_back") > 0).alias("returned"), *keep))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history per patient over all nine tables, its events numbered in order of time.

    Repeated events count once. Times compare as text, so a date comes before the times of its day.
    """
    def events(table: str) -> DataFrame:
        df = load_table(spark, tables_dir, table)
        prefix = "MODALITY_" if table == "imaging_studies" else ""
        return df.select("PATIENT", F.col("START" if "START" in df.columns else "DATE").alias("at"), F.lit(table).alias("table_name"),
                         F.col(f"{prefix}CODE").alias("CODE"), F.col(f"{prefix}DESCRIPTION").alias("DESCRIPTION"))

    # Stored first, as sorting into ranges reads its input twice.
    rows = stored(reduce(DataFrame.unionByName, map(events, RECORD_TABLES)).distinct(), "timeline")
    order = [F.asc_nulls_first(c) for c in ("at", "table_name", "CODE", "DESCRIPTION")]
    return number_within(rows, "PATIENT", order).select("PATIENT", "seq", "at", "table_name", "CODE", "DESCRIPTION")


ONGOING_PAIRS_SQL = """WITH held AS (SELECT DISTINCT PATIENT, DESCRIPTION FROM conditions WHERE STOP IS NULL AND DESCRIPTION IS NOT NULL),
     counts AS (SELECT DESCRIPTION, count(*) AS n FROM held GROUP BY 1),
     pairs AS (SELECT a.DESCRIPTION AS condition_a, b.DESCRIPTION AS condition_b, count(*) AS n_both
               FROM held a JOIN held b ON a.PATIENT = b.PATIENT AND a.DESCRIPTION < b.DESCRIPTION GROUP BY 1, 2)
SELECT condition_a, condition_b, a.n AS n_a, b.n AS n_b, n_both,
       n_both * (SELECT count(DISTINCT PATIENT) FROM conditions)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON condition_a = a.DESCRIPTION JOIN counts b ON condition_b = b.DESCRIPTION"""


def ongoing_condition_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of conditions that are ongoing in the same patients, and how much more often than by chance (``lift``).

    A patient's distinct conditions are gathered into one small set, from which the
    pairs are formed; rows are never joined with each other.
    """
    conditions = load_table(spark, tables_dir, "conditions")
    patients = conditions.select("PATIENT").distinct().agg(F.count("PATIENT").alias("n"))
    sets = (conditions.where("STOP IS NULL AND DESCRIPTION IS NOT NULL AND PATIENT IS NOT NULL")
            .groupBy("PATIENT").agg(F.sort_array(F.collect_set("DESCRIPTION")).alias("held")))
    later = F.transform("held", lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(
        a.alias("condition_a"), b.alias("condition_b"))))
    pairs = sets.select(F.inline(F.flatten(later))).groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("n_both"))
    counts = sets.select(F.explode("held").alias("c")).groupBy("c").agg(F.count(F.lit(1)).alias("n_c"))
    n = patients.first()[0]
    return (pairs.join(counts.toDF("condition_a", "n_a"), "condition_a").join(counts.toDF("condition_b", "n_b"), "condition_b")
            .select("condition_a", "condition_b", "n_a", "n_b", "n_both",
                    (F.col("n_both") * F.lit(n).cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def patient_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each patient's visits and prescriptions cost and insurers paid, and whether the patient looks uninsured.

    Repeated prescriptions are one claim. Claims whose cost or coverage is no plain number
    are counted apart. Amounts add up as decimals, so sums do not depend on the order of rows.
    """
    claims = load_table(spark, tables_dir, "encounters").select("PATIENT", F.col("TOTAL_CLAIM_COST").alias("cost"), "PAYER_COVERAGE").unionByName(
        load_table(spark, tables_dir, "medications").distinct().select("PATIENT", F.col("TOTALCOST").alias("cost"), "PAYER_COVERAGE"))
    readable = F.coalesce(F.col("cost").rlike(NUMBER) & F.col("PAYER_COVERAGE").rlike(NUMBER), F.lit(False))
    parsed = claims.select("PATIENT", readable.alias("ok"), F.col("PAYER_COVERAGE").rlike(ZERO).alias("zero"),
                           *[F.when(readable, F.col(c).try_cast("decimal(28,8)")).alias(n) for c, n in (("cost", "cost"), ("PAYER_COVERAGE", "covered"))])
    out = parsed.groupBy("PATIENT").agg(
        F.count(F.lit(1)).alias("n_claims"), count_true(~F.col("ok")).alias("n_unreadable"), count_true(F.col("ok") & F.col("zero")).alias("n_uncovered"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("cost", "covered")])
    read = F.col("n_claims") - F.col("n_unreadable")
    return out.withColumn("uninsured", (read > 0) & (F.col("n_uncovered") == read))


MISSING_REASONS_SQL = """WITH named AS (
  SELECT ENCOUNTER, DESCRIPTION AS reason, 1 AS source FROM conditions
  UNION SELECT ENCOUNTER, REASONDESCRIPTION, 2 FROM careplans
  UNION SELECT ENCOUNTER, REASONDESCRIPTION, 3 FROM medications
  UNION SELECT ENCOUNTER, REASONDESCRIPTION, 4 FROM procedures)
SELECT Id, ENCOUNTERCLASS, reason, count(source) AS n_tables
FROM encounters LEFT JOIN named ON ENCOUNTER = Id AND reason IS NOT NULL
WHERE REASONDESCRIPTION IS NULL GROUP BY ALL"""


def missing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits without a recorded reason, and the reasons that other records of the same visit name.

    ``n_tables`` tells how many of conditions, care plans, medications and procedures name a
    reason. A visit for which none does has one row without a reason.
    """
    columns = {"conditions": "DESCRIPTION", "careplans": "REASONDESCRIPTION", "medications": "REASONDESCRIPTION", "procedures": "REASONDESCRIPTION"}
    named = reduce(DataFrame.unionByName, [
        load_table(spark, tables_dir, table).select("ENCOUNTER", F.col(column).alias("reason"), F.lit(table).alias("table_name"))
        for table, column in columns.items()]).where("ENCOUNTER IS NOT NULL AND reason IS NOT NULL").distinct()
    reasons = named.groupBy("ENCOUNTER", "reason").agg(F.count(F.lit(1)).alias("n_tables"))
    visits = load_table(spark, tables_dir, "encounters").where("REASONDESCRIPTION IS NULL").select("Id", "ENCOUNTERCLASS")
    return (visits.join(reasons, visits["Id"] == reasons["ENCOUNTER"], "left")
            .select("Id", "ENCOUNTERCLASS", "reason", F.coalesce("n_tables", F.lit(0)).cast("long").alias("n_tables")))
