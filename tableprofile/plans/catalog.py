"""The health-record catalog: every analysis of the nine record tables as a spec.

Each :class:`Output` names a table, the operator and its columns. The same
spec builds the DataFrame (:func:`build_output`), drives the whole job
(:func:`run_catalog`) and fills the DuckDB reference SQL used by the tests
(:func:`reference_sql`), so the three cannot drift apart.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.expressions import col_ref
from tableprofile.operators.association import crosstab, group_values, write_group_report
from tableprofile.operators.episodes import assumed_chronic, chronic, except_values, pseudo_chronic
from tableprofile.operators.filters import where_null
from tableprofile.operators.frequency import sort_by_count, value_counts
from tableprofile.operators.quality import profile_unwanted
from tableprofile.sources.files import read_result, stored, write_list, write_table
from tableprofile.session import new_work_dir
from tableprofile.sources.tables import RECORD_TABLES, read_table, require_columns, table_path


@dataclass(frozen=True)
class Output:
    """One analysis of one table.

    ``kind`` is 'value_counts', 'profile', 'crosstab', 'pseudo_chronic',
    'chronic' or 'group_values'. ``columns`` are its operand columns,
    ``where_null`` an optional column that must be NULL for a row to count.
    ``compat_path`` is its legacy file path, relative to the output folder. Disabled outputs are built on request but not by the job.
    """

    name: str
    table: str
    kind: str
    columns: tuple[str, ...] = ()
    where_null: str | None = None
    compat_path: str = ""
    enabled: bool = True
    needs: tuple[str, ...] = field(default=())

    @property
    def required(self) -> tuple[str, ...]:
        extra = (self.where_null,) if self.where_null else ()
        return tuple(dict.fromkeys(self.columns + extra + self.needs))


def _vc(name, table, column, where=None, path=""):
    return Output(name, table, "value_counts", (column,), where, path)


def _ct(name, table, a, b, where=None, path="", enabled=True):
    return Output(name, table, "crosstab", (a, b), where, path, enabled)


_E = "eda/understanding_entries/"

# The 44 outputs of the job in the order it writes them, followed by three
# analyses that are switched off by default. The compat paths are the legacy
# file names, irregular spellings included, so older readers find the files.
CATALOG: tuple[Output, ...] = (
    _vc("allergies_uvc1", "allergies", "DESCRIPTION", path=_E + "allergies_uvc1.csv"),
    _vc("allergies_uvc2", "allergies", "PATIENT", path=_E + "allergies_uvc2.csv"),
    _vc("allergies_nuvc1", "allergies", "PATIENT", "STOP", _E + "allergies_nuvc1.csv"),
    Output("allergies_unwanted", "allergies", "profile", compat_path=_E + "allergies_unwanted.csv"),
    _vc("careplans_uvc1", "careplans", "PATIENT", path=_E + "careplans_uvc1.csv"),
    _vc("careplans_uvc2", "careplans", "DESCRIPTION", path=_E + "careplans_uvc2.csv"),
    _vc("careplans_uvc3", "careplans", "REASONDESCRIPTION", path=_E + "careplans_uvc3.csv"),
    _vc("careplans_nuvc1", "careplans", "PATIENT", "STOP", _E + "careplans_nuvc1.csv"),
    _vc("careplans_nuvc2", "careplans", "DESCRIPTION", "REASONDESCRIPTION", _E + "careplans_nuvc2.csv"),
    Output("careplans_unwanted", "careplans", "profile", compat_path=_E + "careplans_unwanted.csv"),
    _vc("conditions_uvc1", "conditions", "DESCRIPTION", path=_E + "conditions_uvc1.csv"),
    _vc("conditions_nuvc1", "conditions", "DESCRIPTION", "STOP", _E + "conditions_nuvc1.csv"),
    Output("conditions_pseudo_chronic", "conditions", "pseudo_chronic", ("DESCRIPTION",), None,
           _E + "conditions_psudo_chroninc.csv", needs=("STOP",)),
    Output("conditions_chronic", "conditions", "chronic", ("DESCRIPTION",), None,
           "preprocessed/conditions_chronic.csv", needs=("STOP",)),
    _vc("encounters_uvc1", "encounters", "REASONDESCRIPTION", path=_E + "encounters_uvc1.csv"),
    _vc("encounters_uvc2", "encounters", "DESCRIPTION", path=_E + "encounters_uvc2.csv"),
    _vc("encounters_uvc3", "encounters", "ENCOUNTERCLASS", path=_E + "encounters_uvc3.csv"),
    Output("encounters_unwanted", "encounters", "profile", compat_path=_E + "encounters_unwanted.csv"),
    _vc("encounters_nuvc1", "encounters", "DESCRIPTION", "REASONDESCRIPTION", _E + "encounters_nuvc1.csv"),
    _vc("encounters_nuvc2", "encounters", "ENCOUNTERCLASS", "REASONDESCRIPTION", _E + "encounters_nuvc2.csv"),
    _ct("encounters_ct1", "encounters", "REASONDESCRIPTION", "ENCOUNTERCLASS", path=_E + "encounters_ct1.csv"),
    _ct("encounters_ct2", "encounters", "DESCRIPTION", "ENCOUNTERCLASS", path=_E + "encounters_ct2.csv"),
    _ct("encounters_ct3", "encounters", "DESCRIPTION", "REASONDESCRIPTION", path=_E + "encounters_ct3.csv"),
    _vc("imaging_studies_uvc1", "imaging_studies", "BODYSITE_DESCRIPTION", path=_E + "imaging_studies_uvc1.csv"),
    _vc("imaging_studies_uvc2", "imaging_studies", "SOP_DESCRIPTION", path=_E + "imaging_studies_uvc2.csv"),
    Output("imaging_studies_unwanted", "imaging_studies", "profile",
           compat_path=_E + "imaging_studies_unwanted.csv"),
    _ct("imaging_studies_ct1", "imaging_studies", "BODYSITE_DESCRIPTION", "SOP_DESCRIPTION",
        path=_E + "imaging_studies_ct1.csv"),
    _ct("imaging_studies_ct2", "imaging_studies", "MODALITY_DESCRIPTION", "SOP_DESCRIPTION",
        path=_E + "imaging_studies_ct2.csv"),
    _vc("immunizations_uvc1", "immunizations", "DESCRIPTION", path=_E + "imunization_uvc1.csv"),
    Output("immunizations_unwanted", "immunizations", "profile", compat_path=_E + "immunization_unwanted.csv"),
    _vc("medications_uvc1", "medications", "DESCRIPTION", path=_E + "medications_uvc1.csv"),
    _vc("medications_uvc2", "medications", "REASONDESCRIPTION", path=_E + "medications_uvc2.csv"),
    Output("medications_unwanted", "medications", "profile", compat_path=_E + "medications_unwanted.csv"),
    _ct("medications_ct1", "medications", "DESCRIPTION", "REASONDESCRIPTION", path=_E + "medications_ct1.csv"),
    _vc("medications_nuvc1", "medications", "DESCRIPTION", "REASONDESCRIPTION", _E + "medications_nuvc1.csv"),
    _vc("observations_uvc1", "observations", "DESCRIPTION", path=_E + "observation_DESCRIPTION.csv"),
    Output("observations_unwanted", "observations", "profile", compat_path=_E + "observations_unwanted.csv"),
    _vc("procedures_uvc1", "procedures", "DESCRIPTION", path=_E + "procedures_uvc1.csv"),
    _vc("procedures_uvc2", "procedures", "REASONDESCRIPTION", path=_E + "procedures_uvc2.csv"),
    Output("procedures_unwanted", "procedures", "profile", compat_path=_E + "procedures_unwabted.csv"),
    _vc("procedures_nuvc1", "procedures", "DESCRIPTION", "REASONDESCRIPTION", _E + "procedures_nuvc1.csv"),
    _ct("procedures_ct1", "procedures", "DESCRIPTION", "REASONDESCRIPTION", path=_E + "procedures_ct1.csv"),
    Output("careplans_groups1", "careplans", "group_values", ("DESCRIPTION", "REASONDESCRIPTION"),
           compat_path="eda/understanding_data/careplans_1.txt"),
    Output("careplans_groups2", "careplans", "group_values", ("REASONDESCRIPTION", "DESCRIPTION"),
           compat_path="eda/understanding_data/careplans_2.txt"),
    # Switched off by default; one flag turns each on.
    _ct("encounters_ct_no_reason", "encounters", "DESCRIPTION", "ENCOUNTERCLASS", "REASONDESCRIPTION",
        "eda/encounters_REASONDESCRIPTION_null_crosstab.csv", enabled=False),
    Output("imaging_studies_uvc_modality", "imaging_studies", "value_counts", ("MODALITY_DESCRIPTION",),
           compat_path="eda/imaging_studies_MODALITY_DESCRIPTION.csv", enabled=False),
    _ct("imaging_studies_ct_modality", "imaging_studies", "BODYSITE_DESCRIPTION", "MODALITY_DESCRIPTION",
        path="eda/imaging_studies_crosstab_BODYSITE_DESCRIPTION_MODALITY_DESCRIPTION.csv", enabled=False),
)

OUTPUTS = {o.name: o for o in CATALOG}
# Kinds that ask of each row only whether it has ended.
ENDINGS = ("pseudo_chronic", "chronic")


def count_together(df: DataFrame, specs: list[Output]) -> DataFrame:
    """Row counts (``_n``) of the values and pairs (``a``, ``b``) that several outputs need, from one scan of their table.

    Counts are combined inside every scan task, so what is shuffled and stored is as small as
    the outputs themselves. For the chronic lists, ``b`` only tells whether a row has ended.
    """
    def needed(spec: Output) -> Column:
        if spec.kind in ENDINGS:
            second = F.when(col_ref(spec.needs[0]).isNotNull(), F.lit("ended"))
        else:
            second = col_ref(spec.columns[1]) if len(spec.columns) > 1 else F.lit(None).cast("string")
        entry = F.struct(F.lit(spec.name).alias("output"), col_ref(spec.columns[0]).alias("a"), second.alias("b"))
        return F.when(col_ref(spec.where_null).isNull(), entry) if spec.where_null else entry

    entries = df.select(F.inline(F.array_compact(F.array(*map(needed, specs)))))
    return entries.groupBy("output", "a", "b").agg(F.count(F.lit(1)).alias("_n"))


def build_from_counts(spec: Output, counts: DataFrame, compat: bool = False) -> DataFrame:
    """One output from what :func:`count_together` counted for it."""
    second = spec.needs[0] if spec.kind in ENDINGS else spec.columns[1] if len(spec.columns) > 1 else "b"
    rows = counts.where(F.col("output") == spec.name).select(F.col("a").alias(spec.columns[0]), F.col("b").alias(second), "_n")
    return build_output(replace(spec, where_null=None), rows, compat, weight="_n")


def build_output(spec: Output, df: DataFrame, compat: bool = False, weight: str | None = None) -> DataFrame:
    """The DataFrame of one catalog output over its table ``df``; ``weight`` names a column of row counts."""
    require_columns(df, spec.table, spec.required)
    if spec.kind == "value_counts":
        return value_counts(df, spec.columns[0], where_null=spec.where_null, weight=weight)
    if spec.kind == "profile":
        return profile_unwanted(df, compat=compat)
    if spec.kind == "crosstab":
        src = where_null(df, spec.where_null) if spec.where_null else df
        return crosstab(src, *spec.columns, weight=weight)
    if spec.kind == "pseudo_chronic":
        return pseudo_chronic(df, spec.columns[0], weight=weight)
    if spec.kind == "chronic":
        if compat:
            return assumed_chronic(df, spec.columns[0])
        return chronic(df, spec.columns[0])
    if spec.kind == "group_values":
        return group_values(df, *spec.columns)
    raise ValueError(f"unknown output kind {spec.kind!r}")


def catalog_output(spark: SparkSession, tables_dir: str, name: str, compat: bool = False) -> DataFrame:
    """Write catalog output ``name`` over the tables in ``tables_dir`` and return its rows.

    The result is computed once, into a new folder under the shared checkpoint
    folder. The file is written from there, and the same rows are returned, in the
    output's order. Grouped reports return their pairs.
    """
    spec = OUTPUTS[name]
    if spec.kind == "crosstab":
        spark = case_sensitive_session(spark)
    df = stored(build_output(spec, read_table(spark, table_path(tables_dir, spec.table)), compat), "result")
    counted = spec.kind in ("value_counts", "pseudo_chronic")
    df = sort_by_count(df, df.columns[0]) if counted else df
    _write(spec, df, output_path(new_work_dir(spark, "output"), spec, compat))
    return df


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which column names that differ only in case are two columns.

    Wide tables take their columns from the data ('ambulatory', 'AMBULATORY').
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def output_path(out_dir: str, spec: Output, compat: bool) -> str:
    if compat:
        return os.path.join(out_dir, spec.compat_path)
    suffix = ".txt" if spec.kind == "group_values" else ".csv"
    return os.path.join(out_dir, spec.name + suffix)


def _write(spec: Output, df: DataFrame, path: str, obs: Observation | None = None) -> None:
    if spec.kind == "profile":
        write_table(df, path, label_col="column_name", observation=obs)
    elif spec.kind == "group_values":
        # The report has more lines than pairs; the observation counts pairs.
        write_group_report(df, *spec.columns, path, observation=obs)
    elif spec.kind == "chronic":
        write_list(df, path, order=_by_first_column(df), observation=obs)
    elif spec.kind == "crosstab":
        write_table(df, path, order=_by_first_column(df), observation=obs)
    else:
        write_table(df, path, observation=obs)


def _by_first_column(df: DataFrame) -> list[Column]:
    return [col_ref(df.columns[0]).asc_nulls_first()]


def _chronic_from_results(spark: SparkSession, assumed_path: str, pseudo_path: str, key: str) -> DataFrame:
    """Rebuild the chronic list from two written results, as later jobs would:
    the assumed-chronic values minus the pseudo-chronic ones."""
    schema = f"{key} string, count bigint"
    assumed = read_result(spark, assumed_path, schema)
    pseudo = read_result(spark, pseudo_path, schema).where(col_ref(key).isNotNull())
    return except_values(assumed, pseudo, key)


def run_catalog(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    compat: bool = False,
    fmt: str = "parquet",
    parallelism: int = 4,
    multiline: bool = False,
) -> DataFrame:
    """Read the nine record tables from ``in_dir`` and write all 44 outputs.

    Returns ``(output, n_rows)``, one row per output, where ``n_rows`` is
    counted while the output is written. Every table is checked for the
    columns its outputs use before anything runs, so a missing column fails
    the job with the table's name. Outputs are overwritten, so a rerun after
    an interruption replaces partial files. ``compat`` reproduces the legacy
    counter labels, zero test, chronic list and file names.

    Up to ``parallelism`` outputs are written at once: they are independent
    Spark jobs, and running them side by side keeps the executors busy while
    one job plans, commits or waits for its last task. The chronic list reads
    two written results back, so it runs once they are in place.

    Each table is scanned twice, however many outputs it has: once for its profile,
    and once to count all values and pairs that its other outputs need.

    Parquet input is read as it is, with only the columns in use.
    CSV input would be parsed whole each time, so each CSV table is
    first parsed once into Parquet in a new folder under the shared checkpoint
    folder, and that copy is read. Unlike a cache, the copy survives
    lost executors and keeps column pruning; it is left in place for reuse.
    ``multiline`` reads CSV fields that span lines.
    """
    specs = [s for s in CATALOG if s.enabled]
    frames = {}
    for name in RECORD_TABLES:
        df = read_table(spark, table_path(in_dir, name, fmt), fmt=fmt, multiline=multiline)
        for spec in specs:
            if spec.table == name:
                require_columns(df, name, spec.required)
        frames[name] = df
    if fmt == "csv":
        frames = _staged_as_parquet(spark, frames, parallelism)
    paths = {s.name: output_path(out_dir, s, compat) for s in specs}

    def reads_results(spec: Output) -> bool:
        return spec.kind == "chronic" and not compat

    def produce(spec: Output) -> tuple[str, int]:
        # Under the FAIR scheduler each output gets its own pool, so a large
        # output cannot hold every executor while small ones wait.
        _scheduler_pool(spark, f"tableprofile-{spec.name}")
        try:
            obs = Observation(spec.name)
            if reads_results(spec):
                result = _chronic_from_results(spark, paths["conditions_nuvc1"],
                                               paths["conditions_pseudo_chronic"], spec.columns[0])
            elif spec.kind == "profile":
                result = build_output(spec, frames[spec.table], compat)
            else:
                result = build_from_counts(spec, counted[spec.table], compat)
            _write(spec, result, paths[spec.name], obs)
            return spec.name, int(obs.get["n_rows"])
        finally:
            _scheduler_pool(spark, None)

    def count(table: str) -> DataFrame:
        mine = [s for s in specs if s.table == table and s.kind != "profile" and not reads_results(s)]
        return stored(count_together(frames[table], mine), "counts")

    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counted = dict(zip(RECORD_TABLES, pool.map(count, RECORD_TABLES)))
        for wave in ([s for s in specs if not reads_results(s)], [s for s in specs if reads_results(s)]):
            counts.update(pool.map(produce, wave))
    return spark.createDataFrame([(s.name, counts[s.name]) for s in specs], "output string, n_rows bigint")


def _scheduler_pool(spark: SparkSession, pool: str | None) -> None:
    """Set this thread's scheduler pool where the session exposes its context
    (a remote Spark Connect session does not, and then nothing changes)."""
    try:
        context = spark.sparkContext
    except (NotImplementedError, AttributeError):
        return
    context.setLocalProperty("spark.scheduler.pool", pool)


def _staged_as_parquet(spark: SparkSession, frames: dict[str, DataFrame], parallelism: int) -> dict[str, DataFrame]:
    """Parse each table once and reread it as Parquet from the shared folder."""
    stage = new_work_dir(spark, "staged")

    def stage_one(name: str) -> tuple[str, DataFrame]:
        path = os.path.join(stage, f"{name}.parquet")
        frames[name].write.mode("overwrite").parquet(path)
        return name, read_table(spark, path, fmt="parquet")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(stage_one, list(frames)))


# DuckDB SQL stating what each catalog output returns, over tables registered
# under their own names. ``{c}``, ``{a}``, ``{b}`` are quoted column names.
VALUE_COUNTS_SQL = 'SELECT {c}, count(*) AS "count" FROM {table}{where} GROUP BY ALL ORDER BY 2 DESC, 1 ASC NULLS FIRST'

PROFILE_SQL = """SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v = 'NaN') AS n_nan,
       count(*) FILTER (WHERE v = '?') AS n_question,
       count(*) FILTER (WHERE regexp_matches(v, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$')) AS n_zero
FROM {table} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""

CROSSTAB_SQL = """PIVOT (SELECT coalesce({a}, 'null') AS "{label}", coalesce({b}, 'null') AS _col
       FROM {table}{where})
ON _col USING count(*) GROUP BY "{label}\""""

PSEUDO_CHRONIC_SQL = """SELECT DESCRIPTION, count(STOP) AS "count" FROM conditions
WHERE DESCRIPTION IS NOT NULL
GROUP BY DESCRIPTION HAVING count(*) > count(STOP) AND count(STOP) > 0
ORDER BY 2 DESC, 1"""

CHRONIC_SQL = """SELECT DESCRIPTION FROM conditions WHERE STOP IS NULL
EXCEPT
SELECT DESCRIPTION FROM conditions WHERE STOP IS NOT NULL AND DESCRIPTION IS NOT NULL"""

CHRONIC_COMPAT_SQL = "SELECT DISTINCT DESCRIPTION FROM conditions WHERE STOP IS NULL"

GROUP_VALUES_SQL = "SELECT DISTINCT {a}, {b} FROM {table}"


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def reference_sql(name: str) -> str:
    """DuckDB SQL for catalog output ``name`` (default mode)."""
    spec = OUTPUTS[name]
    where = f" WHERE {_q(spec.where_null)} IS NULL" if spec.where_null else ""
    if spec.kind == "value_counts":
        return VALUE_COUNTS_SQL.format(c=_q(spec.columns[0]), table=spec.table, where=where)
    if spec.kind == "profile":
        return PROFILE_SQL.format(table=spec.table)
    if spec.kind == "crosstab":
        a, b = spec.columns
        return CROSSTAB_SQL.format(a=_q(a), b=_q(b), label=f"{a}_{b}", table=spec.table, where=where)
    if spec.kind == "pseudo_chronic":
        return PSEUDO_CHRONIC_SQL
    if spec.kind == "chronic":
        return CHRONIC_SQL
    if spec.kind == "group_values":
        a, b = spec.columns
        return GROUP_VALUES_SQL.format(a=_q(a), b=_q(b), table=spec.table)
    raise ValueError(name)
