"""The whole job: 44 outputs written, counted and named."""

import os

import pytest

from tableprofile.plans import health_records as hr
from tableprofile.plans.catalog import CATALOG, catalog_output, run_catalog
from tableprofile.sources.files import read_list


def test_run_catalog_counts_match_outputs(spark, sf001, out_dir):
    result = {r.output: r.n_rows for r in run_catalog(spark, sf001, out_dir).collect()}
    assert len(result) == 44
    for spec in CATALOG:
        if not spec.enabled:
            continue
        assert os.path.isdir(os.path.join(out_dir, spec.name + (".txt" if spec.kind == "group_values" else ".csv")))
        assert result[spec.name] == catalog_output(spark, sf001, spec.name).count(), spec.name
    chronic = read_list(spark, os.path.join(out_dir, "conditions_chronic.csv"), "DESCRIPTION")
    assert sorted(chronic.collect(), key=repr) == sorted(hr.chronic_conditions(spark, sf001).collect(), key=repr)


def test_run_catalog_compat_names_and_rerun(spark, sf001, out_dir):
    first = run_catalog(spark, sf001, out_dir, compat=True, parallelism=2).collect()
    again = run_catalog(spark, sf001, out_dir, compat=True).collect()
    assert first == again
    entries = os.listdir(os.path.join(out_dir, "eda", "understanding_entries"))
    assert "conditions_psudo_chroninc.csv" in entries and "imunization_uvc1.csv" in entries
    assert os.path.isdir(os.path.join(out_dir, "preprocessed", "conditions_chronic.csv"))
    assert os.path.isdir(os.path.join(out_dir, "eda", "understanding_data", "careplans_1.txt"))


def test_run_catalog_names_table_missing_a_column(spark, sf001, tmp_path):
    src = tmp_path / "tables"
    for name in ["allergies", "careplans", "conditions", "encounters", "imaging_studies", "immunizations",
                 "medications", "observations", "procedures"]:
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "procedures":
            df = df.drop("REASONDESCRIPTION")
        df.write.parquet(str(src / f"{name}.parquet"))
    with pytest.raises(ValueError, match="procedures"):
        run_catalog(spark, str(src), str(tmp_path / "out"))


def test_run_catalog_from_csv_matches_parquet(spark, data_dir, tmp_path):
    from tableprofile.sources.files import CSV_WRITE_OPTIONS
    from tableprofile.sources.tables import RECORD_TABLES
    small = os.path.join(data_dir, "sf0.001")
    csv_dir = tmp_path / "csv"
    for name in RECORD_TABLES:
        (spark.read.parquet(os.path.join(small, f"{name}.parquet"))
         .write.options(**CSV_WRITE_OPTIONS).csv(str(csv_dir / f"{name}.csv")))
    from_csv = run_catalog(spark, str(csv_dir), str(tmp_path / "a"), fmt="csv").collect()
    from_parquet = run_catalog(spark, small, str(tmp_path / "b")).collect()
    assert from_csv == from_parquet


def test_command_line_writes_the_catalog(spark, data_dir, tmp_path, capsys):
    from tableprofile.__main__ import main
    out = tmp_path / "cli"
    main(["catalog", "--input", os.path.join(data_dir, "sf0.001"), "--output", str(out), "--parallelism", "2"])
    assert os.path.isdir(out / "allergies_uvc1.csv") and os.path.isdir(out / "careplans_groups2.txt")
    assert "conditions_chronic" in capsys.readouterr().out


def test_command_line_runs_an_analysis(spark, data_dir, capsys):
    from tableprofile.__main__ import analyses, main
    assert "patient_ongoing_episodes" in analyses() and "whole_catalog" in analyses()
    main(["analysis", "condition_open_status", "--input", os.path.join(data_dir, "sf0.001"), "--rows", "5"])
    assert "status" in capsys.readouterr().out


def test_rerun_replaces_partial_output(spark, data_dir, tmp_path):
    import glob
    small = os.path.join(data_dir, "sf0.001")
    out = tmp_path / "out"
    run_catalog(spark, small, str(out))

    def contents():
        return {os.path.relpath(os.path.dirname(f), out): sorted(open(f, encoding="utf-8").read().splitlines())
                for f in glob.glob(str(out / "*" / "part-*"))}

    before = contents()
    # Leftover of an interrupted run: a stray part file in one output folder.
    stray = out / "allergies_uvc1.csv" / "part-99999-left-over.csv"
    stray.write_text("junk,1\n", encoding="utf-8")
    run_catalog(spark, small, str(out))
    assert not stray.exists()
    assert contents() == before


def test_run_catalog_from_orc_matches_parquet(spark, data_dir, tmp_path):
    from tableprofile.sources.tables import RECORD_TABLES
    small = os.path.join(data_dir, "sf0.001")
    orc_dir = tmp_path / "orc"
    for name in RECORD_TABLES:
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).write.orc(str(orc_dir / f"{name}.orc"))
    from_orc = run_catalog(spark, str(orc_dir), str(tmp_path / "a"), fmt="orc").collect()
    from_parquet = run_catalog(spark, small, str(tmp_path / "b")).collect()
    assert from_orc == from_parquet
