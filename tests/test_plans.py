"""Plan shape: one scan per profile and per classification, no Python UDFs."""

from tableprofile.operators import open_status, profile_unwanted, value_counts
from tableprofile.sources import load_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_reads_table_once(spark, sf001):
    plan = _plan(profile_unwanted(load_table(spark, sf001, "observations")))
    assert plan.count("FileScan") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_open_status_reads_table_once(spark, sf001):
    plan = _plan(open_status(load_table(spark, sf001, "conditions"), "DESCRIPTION"))
    assert plan.count("FileScan") == 1


def test_value_counts_prune_columns_and_push_filters(spark, sf001):
    df = value_counts(load_table(spark, sf001, "allergies"), "PATIENT", where_null="STOP")
    plan = _plan(df)
    assert "PushedFilters: [IsNull(STOP)]" in plan
    assert "ReadSchema: struct<STOP:string,PATIENT:string>" in plan
    assert "partial_count" in plan


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_crosstab_aggregates_before_each_shuffle(spark, sf001):
    from tableprofile.operators import crosstab
    plan = _final_plan(crosstab(load_table(spark, sf001, "encounters"), "DESCRIPTION", "ENCOUNTERCLASS"))
    assert "partial_count" in plan and "partial_pivotfirst" in plan
    assert plan.count("FileScan") == 1


def test_group_values_is_one_distinct(spark, sf001):
    from tableprofile.operators import group_values
    plan = _final_plan(group_values(load_table(spark, sf001, "careplans"), "DESCRIPTION", "REASONDESCRIPTION"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<DESCRIPTION:string,REASONDESCRIPTION:string>" in plan


def test_patient_episodes_one_shuffle_for_four_tables(spark, sf001):
    from tableprofile.plans.health_records import patient_ongoing_episodes
    plan = _final_plan(patient_ongoing_episodes(spark, sf001))
    assert plan.count("FileScan") == 4 and plan.count("Exchange hashpartitioning") == 1
    assert plan.count("PushedFilters: [IsNull(STOP)]") == 4


def test_hot_stages_run_in_generated_code(spark, sf001):
    import re
    counts = _final_plan(value_counts(load_table(spark, sf001, "observations"), "DESCRIPTION"))
    assert re.search(r"\*\(\d+\) HashAggregate\(keys=\[DESCRIPTION#\d+\], functions=\[partial_count", counts)
    profile = _final_plan(profile_unwanted(load_table(spark, sf001, "observations")))
    assert re.search(r"\*\(\d+\) HashAggregate\(keys=\[\], functions=\[partial_count", profile)
