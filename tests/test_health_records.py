"""The health-record analyses against their reference SQL, on the sample
tables and on the copy with extra NULLs, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest

from tableprofile.plans import health_records as hr
from tableprofile.plans.catalog import CATALOG, reference_sql
from tableprofile.sources.tables import RECORD_TABLES
from tableprofile.streaming import jobs

# Wide tables whose column labels differ only in case, which DuckDB renames.
CASE_CLASH = {"encounters_ct1", "encounters_ct2", "encounters_ct_no_reason"}

CATALOG_CASES = [(s.name, s.name) for s in CATALOG if s.name not in CASE_CLASH]

OTHER_CASES = [
    (hr.all_tables_profile, hr.ALL_TABLES_PROFILE_SQL),
    (hr.patient_ongoing_episodes, hr.PATIENT_ONGOING_EPISODES_SQL),
    (hr.condition_open_status, hr.OPEN_STATUS_SQL.format(table="conditions")),
    (hr.medication_open_status, hr.OPEN_STATUS_SQL.format(table="medications")),
    (hr.observation_value_kinds, hr.OBSERVATION_VALUE_KINDS_SQL),
    (hr.observation_units_per_measure, hr.OBSERVATION_UNITS_SQL),
    (hr.acute_encounter_reason_counts, hr.ACUTE_REASON_COUNTS_SQL),
    (hr.observations_profile_as_coded, hr.PROFILE_AS_CODED_SQL),
    (hr.careplans_distinct_profile, hr.DISTINCT_PROFILE_SQL),
    (hr.medication_reason_pairs, hr.MEDICATION_REASON_PAIRS_SQL),
    (hr.zero_cost_medications, hr.ZERO_COST_MEDICATIONS_SQL),
    (hr.acute_encounters, hr.ACUTE_ENCOUNTERS_SQL),
    (hr.top_encounter_reasons, hr.TOP_ENCOUNTER_REASONS_SQL),
    (hr.rarest_allergy, hr.RAREST_ALLERGY_SQL),
    (hr.patients_with_several_ongoing_allergies, hr.SEVERAL_ONGOING_ALLERGIES_SQL),
    (hr.bodysite_sop_variety, hr.BODYSITE_SOP_VARIETY_SQL),
    (hr.encounter_type_reason_coverage, hr.ENCOUNTER_REASON_COVERAGE_SQL),
    (hr.bodysite_label_variants, hr.BODYSITE_LABEL_VARIANTS_SQL),
    (hr.medication_quality_findings, hr.MEDICATION_FINDINGS_SQL),
    (hr.zero_cost_by_drug, hr.ZERO_COST_BY_DRUG_SQL),
    (hr.merged_condition_counts, hr.MERGED_CONDITION_COUNTS_SQL),
    (hr.observation_numeric_ranges, hr.NUMERIC_RANGES_SQL),
    (hr.allergy_descriptions, hr.ALLERGY_DESCRIPTIONS_SQL),
    (hr.ongoing_allergies, hr.ONGOING_ALLERGIES_SQL),
    (hr.ended_conditions, hr.ENDED_CONDITIONS_SQL),
    (hr.unknown_observation_values, hr.UNKNOWN_OBSERVATION_VALUES_SQL),
    (hr.conditions_ever_open, hr.CONDITIONS_EVER_OPEN_SQL),
    (hr.nan_observation_value_count, hr.NAN_OBSERVATION_COUNT_SQL),
    (hr.careplan_reasons, hr.CAREPLAN_REASONS_SQL),
    (hr.ranked_careplan_descriptions, hr.RANKED_CAREPLANS_SQL),
    (hr.chronic_conditions_by_difference, reference_sql("conditions_chronic")),
    (hr.careplan_description_labels, hr.CAREPLAN_LABELS_SQL),
    (hr.careplan_reason_labels, hr.CAREPLAN_REASON_LABELS_SQL),
    (hr.written_bodysite_counts, reference_sql("imaging_studies_uvc1")),
    (hr.written_careplans_profile, reference_sql("careplans_unwanted")),
    (hr.written_assumed_chronic_list, "SELECT DISTINCT DESCRIPTION FROM conditions WHERE STOP IS NULL"),
    (hr.reread_ongoing_condition_counts, reference_sql("conditions_nuvc1")),
    (hr.written_careplan_report, hr.CAREPLAN_REPORT_SQL),
    (hr.chronic_conditions_as_written, "SELECT DISTINCT DESCRIPTION FROM conditions WHERE STOP IS NULL"),
    (jobs.encounter_class_counts_stream, reference_sql("encounters_uvc3")),
    (jobs.observations_profile_stream, reference_sql("observations_unwanted")),
    (jobs.condition_open_status_stream, hr.OPEN_STATUS_SQL.format(table="conditions")),
    (jobs.daily_encounter_counts_stream, jobs.DAILY_ENCOUNTER_COUNTS_SQL),
]


def _duck(tables_dir):
    con = duckdb.connect()
    for t in RECORD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    return int(v) if isinstance(v, float) and not math.isnan(v) and v == int(v) else v


def _compare(df, con, sql, by_name=False):
    got_cols, got = df.columns, df.collect()
    res = con.sql(sql)
    exp_cols, exp = res.columns, res.fetchall()
    assert exp, "the reference result is empty"
    if by_name:
        assert sorted(got_cols) == sorted(exp_cols)
        order = [got_cols.index(c) for c in exp_cols]
        got = [tuple(r[i] for i in order) for r in got]
    else:
        assert got_cols == exp_cols
    key = repr
    assert sorted((tuple(map(_norm, r)) for r in got), key=key) == sorted((tuple(map(_norm, r)) for r in exp), key=key)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, _duck(path)


@pytest.mark.parametrize("name", [c[0] for c in CATALOG_CASES])
def test_catalog_output(spark, tables, name):
    from tableprofile.plans.catalog import catalog_output
    path, con = tables
    wide = name.endswith(("_ct1", "_ct2", "_ct3", "_modality")) and "uvc" not in name
    _compare(catalog_output(spark, path, name), con, reference_sql(name), by_name=wide)


@pytest.mark.parametrize("func,sql", OTHER_CASES, ids=[c[0].__name__ for c in OTHER_CASES])
def test_analysis(spark, tables, func, sql):
    path, con = tables
    _compare(func(spark, path), con, sql)


@pytest.mark.parametrize("func,sql", [
    (hr.patients_with_several_ongoing_careplans, hr.SEVERAL_ONGOING_PLANS_SQL),
    (hr.allergies_per_patient, hr.ALLERGIES_PER_PATIENT_SQL),
    (hr.encounter_type_classes, hr.ENCOUNTER_TYPE_CLASSES_SQL),
])
def test_open_questions(spark, tables, func, sql):
    path, con = tables
    _compare(func(spark, path), con, sql)


def test_merged_sites_and_reason_variants(spark, tables):
    path, _ = tables
    for r in hr.merged_site_objects(spark, path).collect():
        assert r.n_values >= r.max_by_label and (r.n_labels > 1 or r.n_values == r.max_by_label)
        assert r.is_many == (r.n_values > 1)
    keys = [r.reason_key for r in hr.encounter_reason_variants(spark, path).collect()]
    assert keys and all(keys.count(k) > 1 for k in keys)


def test_ordered_outputs_come_sorted(spark, tables):
    path, _ = tables
    rows = hr.encounter_reason_counts(spark, path).collect()
    keys = [(-r["count"], r.REASONDESCRIPTION is not None, r.REASONDESCRIPTION or "") for r in rows]
    assert keys == sorted(keys)


def test_wide_tables_with_case_variants_match_long_form(spark, tables, tmp_path):
    path, _ = tables
    for wide_fn, a, b in [(hr.encounter_reason_by_class, "REASONDESCRIPTION", "ENCOUNTERCLASS"),
                          (hr.encounter_type_by_class, "DESCRIPTION", "ENCOUNTERCLASS")]:
        wide = wide_fn(spark, path)
        wide.write.mode("overwrite").parquet(str(tmp_path / "wide"))     # both labels are columns of their own
        cols = wide.columns
        cells = {(r[0], c): r[i] for r in wide.collect() for i, c in enumerate(cols) if i}
        from tableprofile.operators import crosstab_long
        from tableprofile.sources import load_table
        long = crosstab_long(load_table(spark, path, "encounters"), a, b).collect()
        expected = {}
        for r in long:
            k = ("null" if r[a] is None else r[a], "null" if r[b] is None else r[b])
            expected[k] = expected.get(k, 0) + r["count"]
        assert {k: v for k, v in cells.items() if v} == expected


def test_approx_queries_within_bounds(spark, tables):
    path, con = tables
    exact = {r[0]: r[1] for r in con.sql(
        "SELECT column_name, count(DISTINCT v) FROM observations "
        "UNPIVOT (v FOR column_name IN (COLUMNS(*))) GROUP BY 1").fetchall()}
    for r in hr.observations_approx_distinct(spark, path).collect():
        assert abs(r.n_distinct_approx - exact.get(r.column_name, 0)) <= 0.05 * exact.get(r.column_name, 0)
    total = con.sql("SELECT count(*) FROM observations").fetchall()[0][0]
    counts = dict(con.sql("SELECT PATIENT, count(*) FROM observations GROUP BY 1").fetchall())
    got = {r.PATIENT: r.count_approx for r in hr.heavy_observation_patients(spark, path).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total and abs(got[p] - counts[p]) <= 0.05 * counts[p] for p in got)


def test_label_merge_covers_every_label(spark, tables):
    path, con = tables
    merged = hr.merged_label_variants(spark, path).collect()
    sites = {r[0]: r[1] for r in con.sql(
        "SELECT BODYSITE_DESCRIPTION, count(*) FROM imaging_studies "
        "WHERE BODYSITE_DESCRIPTION IS NOT NULL GROUP BY 1").fetchall()}
    got = {r.label: r["count"] for r in merged if r.table_name == "imaging_studies"}
    assert got == sites
    canon = {r.label: r.canonical_label for r in merged}
    assert all(canon[c] == c for c in canon.values())
