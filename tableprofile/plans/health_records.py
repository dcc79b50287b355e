"""The health-record analyses, one function per analysis.

Every function takes a session and the folder holding the nine record tables
(one Parquet file each, named after the table) and returns a DataFrame. The
per-table outputs of the catalog delegate to :mod:`tableprofile.plans.catalog`;
the others compose operators directly. Constants ending in ``_SQL`` state in
DuckDB SQL what an analysis returns, over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.functions.expressions import count_true, group_label, is_number, is_zero, value_label
from tableprofile.operators.association import (
    crosstab_long,
    distinct_values,
    group_report_lines,
    one_to_many,
    null_coverage,
    report_order,
)
from tableprofile.operators.episodes import (
    assumed_chronic,
    except_values,
    open_counts_by_key,
    open_status,
)
from tableprofile.operators.filters import (
    project,
    where_equals,
    where_in,
    where_in_table,
    where_not_null,
    where_null,
    where_zero,
)
from tableprofile.operators.frequency import (
    count_order,
    with_position,
    frequent_values,
    least_frequent,
    most_frequent,
    repeated_keys,
    value_counts,
)
from tableprofile.operators.labels import label_key, label_variants, merge_label_variants
from tableprofile.operators.quality import (
    approx_profile_distinct,
    count_where,
    profile_distinct,
    profile_unwanted,
    quality_findings,
    value_kinds,
)
from tableprofile.plans.catalog import catalog_output, run_catalog
from tableprofile.session import new_work_dir
from tableprofile.sources.files import read_lines, read_list, read_result, stored, write_lines, write_list, write_table
from tableprofile.sources.tables import RECORD_TABLES, load_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


# --- The catalog: frequency tables, profiles, crosstabs and chronic lists ---

def allergy_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each allergy is recorded, largest first."""
    return catalog_output(spark, tables_dir, "allergies_uvc1")


def allergy_patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allergy rows per patient, largest first."""
    return catalog_output(spark, tables_dir, "allergies_uvc2")


def ongoing_allergy_patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ongoing allergies (NULL STOP) per patient, to find patients with several."""
    return catalog_output(spark, tables_dir, "allergies_nuvc1")


def allergies_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every allergies column."""
    return catalog_output(spark, tables_dir, "allergies_unwanted")


def careplan_patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care plan rows per patient, largest first."""
    return catalog_output(spark, tables_dir, "careplans_uvc1")


def careplan_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each care plan is used, largest first."""
    return catalog_output(spark, tables_dir, "careplans_uvc2")


def careplan_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care plan reasons, NULL (no major medical reason) included, largest first."""
    return catalog_output(spark, tables_dir, "careplans_uvc3")


def ongoing_careplan_patient_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ongoing care plans (NULL STOP) per patient, largest first."""
    return catalog_output(spark, tables_dir, "careplans_nuvc1")


def careplans_without_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care plans used without a medical reason, largest first."""
    return catalog_output(spark, tables_dir, "careplans_nuvc2")


def careplans_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every careplans column."""
    return catalog_output(spark, tables_dir, "careplans_unwanted")


def condition_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each condition is diagnosed, largest first."""
    return catalog_output(spark, tables_dir, "conditions_uvc1")


def ongoing_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions counted over ongoing rows: the assumed chronic conditions."""
    return catalog_output(spark, tables_dir, "conditions_nuvc1")


def pseudo_chronic_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions ongoing in some rows yet ended in others, with ended rows."""
    return catalog_output(spark, tables_dir, "conditions_pseudo_chronic")


def chronic_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions ongoing somewhere and never ended anywhere."""
    return catalog_output(spark, tables_dir, "conditions_chronic")


def chronic_conditions_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition ongoing in at least one row: the legacy chronic list,
    written before the pseudo-chronic ones were removed."""
    return catalog_output(spark, tables_dir, "conditions_chronic", compat=True)


def encounter_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter reasons, NULL (no major medical reason) included, largest first."""
    return catalog_output(spark, tables_dir, "encounters_uvc1")


def encounter_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each encounter type occurs, largest first."""
    return catalog_output(spark, tables_dir, "encounters_uvc2")


def encounter_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each encounter class occurs, largest first."""
    return catalog_output(spark, tables_dir, "encounters_uvc3")


def encounters_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every encounters column."""
    return catalog_output(spark, tables_dir, "encounters_unwanted")


def encounter_types_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter types among encounters without a medical reason."""
    return catalog_output(spark, tables_dir, "encounters_nuvc1")


def encounter_classes_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter classes among encounters without a medical reason."""
    return catalog_output(spark, tables_dir, "encounters_nuvc2")


def encounter_reason_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of encounter reason by class."""
    return catalog_output(spark, tables_dir, "encounters_ct1")


def encounter_type_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of encounter type by class."""
    return catalog_output(spark, tables_dir, "encounters_ct2")


def encounter_type_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of encounter type by reason."""
    return catalog_output(spark, tables_dir, "encounters_ct3")


def encounter_type_by_class_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of encounter type by class, over encounters without a reason."""
    return catalog_output(spark, tables_dir, "encounters_ct_no_reason")


def imaging_bodysite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each imaged body site occurs, largest first."""
    return catalog_output(spark, tables_dir, "imaging_studies_uvc1")


def imaging_sop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each imaging object class (SOP) occurs, largest first."""
    return catalog_output(spark, tables_dir, "imaging_studies_uvc2")


def imaging_studies_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every imaging_studies column."""
    return catalog_output(spark, tables_dir, "imaging_studies_unwanted")


def imaging_bodysite_by_sop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of body site by imaging object class."""
    return catalog_output(spark, tables_dir, "imaging_studies_ct1")


def imaging_modality_by_sop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of modality by imaging object class."""
    return catalog_output(spark, tables_dir, "imaging_studies_ct2")


def imaging_modality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each imaging modality occurs, largest first."""
    return catalog_output(spark, tables_dir, "imaging_studies_uvc_modality")


def imaging_bodysite_by_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of body site by modality."""
    return catalog_output(spark, tables_dir, "imaging_studies_ct_modality")


def immunization_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each vaccine is given, largest first."""
    return catalog_output(spark, tables_dir, "immunizations_uvc1")


def immunizations_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every immunizations column."""
    return catalog_output(spark, tables_dir, "immunizations_unwanted")


def medication_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each drug is prescribed, largest first."""
    return catalog_output(spark, tables_dir, "medications_uvc1")


def medication_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescription reasons, NULL included, largest first."""
    return catalog_output(spark, tables_dir, "medications_uvc2")


def medications_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every medications column."""
    return catalog_output(spark, tables_dir, "medications_unwanted")


def medication_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of drug by prescription reason."""
    return catalog_output(spark, tables_dir, "medications_ct1")


def medications_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs prescribed without a recorded reason, largest first."""
    return catalog_output(spark, tables_dir, "medications_nuvc1")


def observation_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each measure is observed, largest first."""
    return catalog_output(spark, tables_dir, "observations_uvc1")


def observations_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every observations column."""
    return catalog_output(spark, tables_dir, "observations_unwanted")


def procedure_description_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each procedure is done, largest first."""
    return catalog_output(spark, tables_dir, "procedures_uvc1")


def procedure_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure reasons, NULL included, largest first."""
    return catalog_output(spark, tables_dir, "procedures_uvc2")


def procedures_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, 'NaN', '?' and zero counts for every procedures column."""
    return catalog_output(spark, tables_dir, "procedures_unwanted")


def procedures_without_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedures done without a recorded reason, largest first."""
    return catalog_output(spark, tables_dir, "procedures_nuvc1")


def procedure_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contingency table of procedure by reason."""
    return catalog_output(spark, tables_dir, "procedures_ct1")


def careplan_reasons_by_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (plan, reason) pairs: the reasons each care plan serves."""
    return catalog_output(spark, tables_dir, "careplans_groups1")


def careplan_descriptions_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (reason, plan) pairs: the care plans used for each reason."""
    return catalog_output(spark, tables_dir, "careplans_groups2")


def whole_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job into a new folder under the shared checkpoint folder
    and return each output's name and row count."""
    return run_catalog(spark, tables_dir, new_work_dir(spark, "catalog"))


# --- Analyses across or beyond the catalog ---

ALL_TABLES_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, * FROM ("
    "SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_null, "
    "count(*) FILTER (WHERE v = 'NaN') AS n_nan, count(*) FILTER (WHERE v = '?') AS n_question, "
    "count(*) FILTER (WHERE regexp_matches(v, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$')) AS n_zero "
    f"FROM {t} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY column_name)"
    for t in RECORD_TABLES
)


def profile_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One data-quality profile across all nine tables, as one plan.

    Each table is profiled by its own one-scan aggregate; the nine results are
    unioned, so they run as branches of one job.
    """
    parts = [profile_unwanted(_table(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in RECORD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _written(df: DataFrame, purpose: str, order=None) -> DataFrame:
    """Compute ``df`` once, write it as headed CSV under the shared checkpoint
    folder and return the same rows (sorted by ``order``)."""
    rows = stored(df, purpose)
    write_table(rows, new_work_dir(df.sparkSession, purpose) + "/result.csv", order=order)
    return rows.orderBy(*order) if order else rows


def all_tables_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of all nine tables, computed in one job and written as one
    CSV result with a header; returns the written rows."""
    return _written(profile_all_tables(spark, tables_dir), "all-tables-profile")


PATIENT_ONGOING_EPISODES_SQL = """SELECT PATIENT,
       count(*) FILTER (WHERE t = 'allergies') AS n_allergies,
       count(*) FILTER (WHERE t = 'careplans') AS n_careplans,
       count(*) FILTER (WHERE t = 'conditions') AS n_conditions,
       count(*) FILTER (WHERE t = 'medications') AS n_medications
FROM (SELECT PATIENT, 'allergies' AS t FROM allergies WHERE STOP IS NULL
      UNION ALL SELECT PATIENT, 'careplans' FROM careplans WHERE STOP IS NULL
      UNION ALL SELECT PATIENT, 'conditions' FROM conditions WHERE STOP IS NULL
      UNION ALL SELECT PATIENT, 'medications' FROM medications WHERE STOP IS NULL)
GROUP BY PATIENT"""


def patient_ongoing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, ongoing allergies, care plans, conditions and medications."""
    tables = {t: _table(spark, tables_dir, t) for t in ("allergies", "careplans", "conditions", "medications")}
    return open_counts_by_key(tables, "PATIENT")


OPEN_STATUS_SQL = """SELECT DESCRIPTION, count(*) - count(STOP) AS n_open, count(STOP) AS n_closed,
       CASE WHEN count(*) = count(STOP) THEN 'never_open'
            WHEN count(STOP) = 0 OR DESCRIPTION IS NULL THEN 'always_open' ELSE 'mixed' END AS status
FROM {table} GROUP BY DESCRIPTION"""


def condition_open_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each condition as always open (chronic), mixed or never open."""
    return open_status(_table(spark, tables_dir, "conditions"), "DESCRIPTION")


def medication_open_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drug as always ongoing (long-term), mixed or never ongoing."""
    return open_status(_table(spark, tables_dir, "medications"), "DESCRIPTION")


OBSERVATION_VALUE_KINDS_SQL = """SELECT DESCRIPTION, count(*) AS n_rows,
       count(*) FILTER (WHERE k = 1) AS n_null, count(*) FILTER (WHERE k = 2) AS n_nan,
       count(*) FILTER (WHERE k = 3) AS n_question, count(*) FILTER (WHERE k = 4) AS n_zero,
       count(*) FILTER (WHERE k = 5) AS n_number, count(*) FILTER (WHERE k = 6) AS n_other
FROM (SELECT DESCRIPTION, CASE WHEN VALUE IS NULL THEN 1 WHEN VALUE = 'NaN' THEN 2 WHEN VALUE = '?' THEN 3
                 WHEN regexp_matches(VALUE, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$') THEN 4
                 WHEN regexp_matches(VALUE, '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*$') THEN 5
                 ELSE 6 END AS k
      FROM observations)
GROUP BY DESCRIPTION"""


def observation_value_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure, values split into missing, placeholder, zero, number and other text."""
    return value_kinds(_table(spark, tables_dir, "observations"), "DESCRIPTION", "VALUE")


OBSERVATION_UNITS_SQL = """SELECT DESCRIPTION, count(*) AS n_values, count(*) > 1 AS is_many
FROM (SELECT DISTINCT DESCRIPTION, UNITS FROM observations) GROUP BY DESCRIPTION"""


def observation_units_per_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each measure, the number of distinct units it is recorded in."""
    return one_to_many(_table(spark, tables_dir, "observations"), "DESCRIPTION", "UNITS")


ACUTE_REASON_COUNTS_SQL = """SELECT ENCOUNTERCLASS, REASONDESCRIPTION, count(*) AS "count" FROM encounters
WHERE ENCOUNTERCLASS IN ('emergency', 'urgentcare')
GROUP BY ALL ORDER BY 1, 3 DESC, 2 NULLS FIRST"""

# The encounter classes the analysis singles out as acute care.
ACUTE_CLASSES = ("emergency", "urgentcare")


def acute_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons for emergency and urgent care encounters, counted per class,
    ordered by class, then count descending, then reason (NULL first)."""
    acute = where_in(_table(spark, tables_dir, "encounters"), "ENCOUNTERCLASS", ACUTE_CLASSES)
    return (acute.groupBy("ENCOUNTERCLASS", "REASONDESCRIPTION").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(*_acute_order()))


def _acute_order():
    return [F.asc("ENCOUNTERCLASS"), F.desc("count"), F.asc_nulls_first("REASONDESCRIPTION")]


def acute_encounter_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The acute-care reason counts written as headed CSV without an index
    column; returns the written rows in their order."""
    return _written(acute_reason_counts(spark, tables_dir), "acute-reasons", order=_acute_order())


PROFILE_AS_CODED_SQL = """SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) AS nan_count,
       count(*) FILTER (WHERE v = 'NaN') AS null_count,
       count(*) FILTER (WHERE v = '?') AS q_count,
       count(*) FILTER (WHERE regexp_matches(v, '^\\s*[+-]?(0+|0*[.][0-9]*)\\s*$')) AS zero_count
FROM observations UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""


def observations_profile_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations profile in the legacy form: swapped counter labels
    and a truncating zero test."""
    return catalog_output(spark, tables_dir, "observations_unwanted", compat=True)


DISTINCT_PROFILE_SQL = """SELECT column_name, count(*) AS n_distinct FROM (SELECT DISTINCT column_name, v
  FROM careplans UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))) GROUP BY column_name"""


def careplans_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values per careplans column, NULL counted as one value."""
    return profile_distinct(_table(spark, tables_dir, "careplans"))


MEDICATION_REASON_PAIRS_SQL = """SELECT DESCRIPTION, REASONDESCRIPTION, count(*) AS "count"
FROM medications GROUP BY ALL"""


def medication_reason_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug by reason in long form: one row per pair that occurs."""
    return crosstab_long(_table(spark, tables_dir, "medications"), "DESCRIPTION", "REASONDESCRIPTION")


ZERO_COST_MEDICATIONS_SQL = """SELECT * FROM medications
WHERE regexp_matches(TOTALCOST, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$')"""


def zero_cost_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions whose total cost is zero: suspect data."""
    return where_zero(_table(spark, tables_dir, "medications"), "TOTALCOST")


ACUTE_ENCOUNTERS_SQL = "SELECT * FROM encounters WHERE ENCOUNTERCLASS IN ('emergency', 'urgentcare')"


def acute_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency and urgent care encounters, every column."""
    return where_in(_table(spark, tables_dir, "encounters"), "ENCOUNTERCLASS", ACUTE_CLASSES)


TOP_ENCOUNTER_REASONS_SQL = """SELECT REASONDESCRIPTION, count(*) AS "count" FROM encounters
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST LIMIT 2"""


def top_encounter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two most common encounter reasons, NULL included."""
    return most_frequent(_table(spark, tables_dir, "encounters"), "REASONDESCRIPTION", k=2)


RAREST_ALLERGY_SQL = """SELECT DESCRIPTION, count(*) AS "count" FROM allergies
GROUP BY 1 ORDER BY 2, 1 ASC NULLS FIRST LIMIT 1"""


def rarest_allergy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least common allergy label, to spot rare or misspelt labels."""
    return least_frequent(_table(spark, tables_dir, "allergies"), "DESCRIPTION", k=1)


SEVERAL_ONGOING_ALLERGIES_SQL = """SELECT PATIENT, count(*) AS "count" FROM allergies WHERE STOP IS NULL
GROUP BY 1 HAVING count(*) >= 2"""


def patients_with_several_ongoing_allergies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with two or more ongoing allergies."""
    return repeated_keys(_table(spark, tables_dir, "allergies"), "PATIENT", where_null="STOP", min_count=2)


BODYSITE_SOP_VARIETY_SQL = """SELECT BODYSITE_DESCRIPTION, count(*) AS n_values, count(*) > 1 AS is_many
FROM (SELECT DISTINCT BODYSITE_DESCRIPTION, SOP_DESCRIPTION FROM imaging_studies) GROUP BY 1"""


def bodysite_sop_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each body site, how many distinct imaging object classes it has."""
    return one_to_many(_table(spark, tables_dir, "imaging_studies"), "BODYSITE_DESCRIPTION", "SOP_DESCRIPTION")


ENCOUNTER_REASON_COVERAGE_SQL = """SELECT DESCRIPTION, count(*) AS n_rows,
       count(*) - count(REASONDESCRIPTION) AS n_null, count(REASONDESCRIPTION) = 0 AS all_null
FROM encounters GROUP BY 1"""


def encounter_type_reason_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encounter type, all rows against rows without a reason."""
    return null_coverage(_table(spark, tables_dir, "encounters"), "DESCRIPTION", "REASONDESCRIPTION")


BODYSITE_LABEL_VARIANTS_SQL = """SELECT stem, BODYSITE_DESCRIPTION, "count" FROM (
  SELECT regexp_extract(lower(BODYSITE_DESCRIPTION), '\\p{L}+', 0) AS stem, BODYSITE_DESCRIPTION,
         count(*) AS "count"
  FROM imaging_studies WHERE BODYSITE_DESCRIPTION IS NOT NULL GROUP BY 1, 2)
WHERE stem <> '' QUALIFY count(*) OVER (PARTITION BY stem) > 1"""


def bodysite_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body-site labels sharing a first word, with counts, left unmerged."""
    return label_variants(_table(spark, tables_dir, "imaging_studies"), "BODYSITE_DESCRIPTION")


# Findings that the data's meaning explains: ongoing prescriptions have no
# stop date, minor prescriptions have no reason, and some are not covered.
EXPECTED_MEDICATION_FINDINGS = (
    ("STOP", "n_null"),
    ("REASONCODE", "n_null"),
    ("REASONDESCRIPTION", "n_null"),
    ("PAYER_COVERAGE", "n_zero"),
)

MEDICATION_FINDINGS_SQL = """SELECT column_name, kind, count(*) AS n,
       (column_name, kind) IN (('STOP', 'n_null'), ('REASONCODE', 'n_null'),
                               ('REASONDESCRIPTION', 'n_null'), ('PAYER_COVERAGE', 'n_zero')) AS expected
FROM (SELECT column_name, CASE WHEN v IS NULL THEN 'n_null' WHEN v = 'NaN' THEN 'n_nan' WHEN v = '?' THEN 'n_question'
                               WHEN regexp_matches(v, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$') THEN 'n_zero' END AS kind
      FROM medications UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
WHERE kind IS NOT NULL GROUP BY 1, 2"""


def medication_quality_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-zero counter of the medications profile, expected or suspect."""
    return quality_findings(_table(spark, tables_dir, "medications"), EXPECTED_MEDICATION_FINDINGS)


def observations_approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per observations column, in one pass."""
    return approx_profile_distinct(_table(spark, tables_dir, "observations"))


def heavy_observation_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients holding at least 1% of all observations, with their counts."""
    return frequent_values(_table(spark, tables_dir, "observations"), "PATIENT", support=0.01)


def merged_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body-site and condition labels mapped to one canonical label each."""
    parts = []
    for table, column in (("imaging_studies", "BODYSITE_DESCRIPTION"), ("conditions", "DESCRIPTION")):
        merged = merge_label_variants(_table(spark, tables_dir, table), column)
        parts.append(merged.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return parts[0].unionByName(parts[1])


# --- Single operators on the record tables ---

ALLERGY_DESCRIPTIONS_SQL = "SELECT DESCRIPTION FROM allergies"


def allergy_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DESCRIPTION column of allergies, duplicates kept."""
    return project(_table(spark, tables_dir, "allergies"), "DESCRIPTION")


ONGOING_ALLERGIES_SQL = "SELECT * FROM allergies WHERE STOP IS NULL"


def ongoing_allergies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allergy rows that are still ongoing (NULL STOP)."""
    return where_null(_table(spark, tables_dir, "allergies"), "STOP")


ENDED_CONDITIONS_SQL = "SELECT * FROM conditions WHERE STOP IS NOT NULL"


def ended_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition rows that have ended (a STOP value, blanks included)."""
    return where_not_null(_table(spark, tables_dir, "conditions"), "STOP")


UNKNOWN_OBSERVATION_VALUES_SQL = "SELECT * FROM observations WHERE VALUE = '?'"


def unknown_observation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows whose VALUE is the placeholder '?'."""
    return where_equals(_table(spark, tables_dir, "observations"), "VALUE", "?")


CONDITIONS_EVER_OPEN_SQL = """SELECT * FROM conditions
WHERE DESCRIPTION IN (SELECT DESCRIPTION FROM conditions WHERE STOP IS NULL)"""


def conditions_ever_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of conditions that are ongoing in at least one row."""
    conditions = _table(spark, tables_dir, "conditions")
    return where_in_table(conditions, where_null(conditions, "STOP"), "DESCRIPTION")


NAN_OBSERVATION_COUNT_SQL = """SELECT count(*) AS "count" FROM observations WHERE VALUE = 'NaN'"""


def nan_observation_value_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of observations whose VALUE is the text 'NaN'."""
    obs = _table(spark, tables_dir, "observations")
    return count_where(obs, F.col("VALUE") == F.lit("NaN"))


CAREPLAN_REASONS_SQL = "SELECT DISTINCT REASONDESCRIPTION FROM careplans"


def careplan_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct care plan reasons, NULL included."""
    return distinct_values(_table(spark, tables_dir, "careplans"), "REASONDESCRIPTION")


RANKED_CAREPLANS_SQL = """SELECT DESCRIPTION, count(*) AS "count",
       row_number() OVER (ORDER BY count(*) DESC, DESCRIPTION ASC NULLS FIRST) AS pos
FROM careplans GROUP BY 1"""


def ranked_careplan_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Care plan counts in rank order, with the rank as ``pos``.

    Positions are assigned per sorted partition plus an offset, so a
    frequency table with millions of values is never numbered in one task.
    """
    counts = value_counts(_table(spark, tables_dir, "careplans"), "DESCRIPTION", sort=False)
    return with_position(counts, count_order("DESCRIPTION"))


def chronic_conditions_by_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chronic list as a set difference: assumed chronic minus the
    conditions that also end somewhere."""
    conditions = _table(spark, tables_dir, "conditions")
    ended = where_not_null(conditions, "STOP").where(F.col("DESCRIPTION").isNotNull())
    return except_values(assumed_chronic(conditions, "DESCRIPTION"), ended, "DESCRIPTION")


CAREPLAN_LABELS_SQL = """SELECT DISTINCT DESCRIPTION, upper(coalesce(DESCRIPTION, 'None')) AS label FROM careplans"""
CAREPLAN_REASON_LABELS_SQL = """SELECT DISTINCT REASONDESCRIPTION, lower(coalesce(REASONDESCRIPTION, 'None')) AS label
FROM careplans"""


def careplan_description_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each care plan with its heading in the grouped report."""
    plans = distinct_values(_table(spark, tables_dir, "careplans"), "DESCRIPTION")
    return plans.withColumn("label", group_label(F.col("DESCRIPTION")))


def careplan_reason_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each care plan reason with its line in the grouped report."""
    reasons = distinct_values(_table(spark, tables_dir, "careplans"), "REASONDESCRIPTION")
    return reasons.withColumn("label", value_label(F.col("REASONDESCRIPTION")))


# --- Results written and read back ---

def written_bodysite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body-site counts written as CSV and read back."""
    path = write_table(imaging_bodysite_counts(spark, tables_dir), new_work_dir(spark, "csv") + "/out.csv")
    return read_result(spark, path, "BODYSITE_DESCRIPTION string, count bigint")


def written_careplans_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The careplans profile written with its row labels under an empty
    header, and read back."""
    path = write_table(careplans_profile(spark, tables_dir), new_work_dir(spark, "csv") + "/out.csv",
                       label_col="column_name")
    return read_result(spark, path, "column_name string, n_null bigint, n_nan bigint, "
                                    "n_question bigint, n_zero bigint")


def written_assumed_chronic_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assumed chronic conditions written one per line and read back."""
    conditions = _table(spark, tables_dir, "conditions")
    path = write_list(assumed_chronic(conditions, "DESCRIPTION"), new_work_dir(spark, "list") + "/out.csv")
    return read_list(spark, path, "DESCRIPTION")


def reread_ongoing_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assumed chronic counts written as CSV and read back as an input."""
    path = write_table(ongoing_condition_counts(spark, tables_dir), new_work_dir(spark, "csv") + "/out.csv")
    return read_result(spark, path, "DESCRIPTION string, count bigint")


def written_careplan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouped report of care plan reasons per plan, written as text and
    read back as numbered lines."""
    pairs = careplan_reasons_by_description(spark, tables_dir)
    path = write_lines(group_report_lines(pairs, "DESCRIPTION", "REASONDESCRIPTION"),
                       new_work_dir(spark, "report") + "/out.txt", report_order())
    return read_lines(spark, path)


CAREPLAN_REPORT_SQL = """SELECT row_number() OVER (ORDER BY sec, g NULLS FIRST, pos, v NULLS FIRST) AS line_no, line FROM (
  SELECT 0 AS sec, NULL AS g, pos, NULL AS v, line FROM (VALUES (0, 'GROUPED BY: DESCRIPTION'),
    (1, 'VALUES: REASONDESCRIPTION'), (2, repeat('_', 59)), (3, ''), (4, 'NONE ')) h(pos, line)
  UNION ALL SELECT DISTINCT 1, DESCRIPTION, 0, NULL, upper(DESCRIPTION) FROM careplans WHERE DESCRIPTION IS NOT NULL
  UNION ALL SELECT DISTINCT 1, DESCRIPTION, 1, REASONDESCRIPTION, lower(coalesce(REASONDESCRIPTION, 'None'))
            FROM careplans
  UNION ALL SELECT DISTINCT 1, DESCRIPTION, 2, NULL, '' FROM careplans WHERE DESCRIPTION IS NOT NULL)"""



# --- Follow-ups to the findings ---

ZERO_COST_BY_DRUG_SQL = """SELECT DESCRIPTION, count(*) AS n_rows,
       count(*) FILTER (WHERE regexp_matches(TOTALCOST, '^\\s*[+-]?(0+[.]?0*|[.]0+)\\s*$')) AS n_zero_cost
FROM medications GROUP BY DESCRIPTION"""


def zero_cost_by_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug, all prescriptions against those whose total cost is zero, to
    see whether the suspect zero costs cluster on some drugs."""
    meds = _table(spark, tables_dir, "medications")
    return meds.groupBy("DESCRIPTION").agg(
        F.count(F.lit(1)).alias("n_rows"), count_true(is_zero(meds, "TOTALCOST")).alias("n_zero_cost"))


MERGED_CONDITION_COUNTS_SQL = """WITH labels AS (
  SELECT DESCRIPTION AS label, count(*) AS n,
         trim(regexp_replace(trim(regexp_replace(lower(DESCRIPTION), '\\s+', ' ', 'g')),
                             '(\\s*\\([^()]*\\))+\\s*$', '')) AS label_key
  FROM conditions WHERE DESCRIPTION IS NOT NULL GROUP BY 1)
SELECT first(label ORDER BY n DESC, label) AS canonical_label, sum(n) AS "count", count(*) AS n_variants
FROM labels GROUP BY label_key"""


def merged_condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition frequencies after merging label variants (case, spacing,
    trailing qualifiers) into their canonical label; NULL is left out."""
    merged = merge_label_variants(_table(spark, tables_dir, "conditions"), "DESCRIPTION")
    return merged.groupBy("canonical_label").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_variants"))


NUMERIC_RANGES_SQL = """SELECT DESCRIPTION, UNITS, count(*) AS n_numbers,
       min(CAST(regexp_replace(VALUE, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS min_value,
       max(CAST(regexp_replace(VALUE, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS max_value
FROM observations
WHERE regexp_matches(VALUE, '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*$')
GROUP BY DESCRIPTION, UNITS"""


def observation_numeric_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure and unit, how many values read as plain numbers and their
    smallest and largest value, to spot measures recorded in mixed units."""
    obs = _table(spark, tables_dir, "observations")
    number = F.expr("CAST(regexp_replace(VALUE, '^\\\\s+|\\\\s+$', '') AS DOUBLE)")
    return (obs.where(is_number(obs, "VALUE"))
            .groupBy("DESCRIPTION", "UNITS")
            .agg(F.count(F.lit(1)).alias("n_numbers"), F.min(number).alias("min_value"),
                 F.max(number).alias("max_value")))


# --- Questions the findings leave open ---

SEVERAL_ONGOING_PLANS_SQL = """SELECT PATIENT, count(DISTINCT Id) AS count FROM careplans
WHERE STOP IS NULL GROUP BY PATIENT HAVING count(DISTINCT Id) > 1"""


def patients_with_several_ongoing_careplans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients with two or more ongoing care plans; repeated rows of a plan count once."""
    plans = _table(spark, tables_dir, "careplans").where("STOP IS NULL").select("PATIENT", "Id").distinct()
    return repeated_keys(plans, "PATIENT")


def _folded(column: str):
    """A label without regard to case and surrounding white space."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


ALLERGIES_PER_PATIENT_SQL = """SELECT PATIENT, count(DISTINCT lower(trim(DESCRIPTION))) AS n_allergies,
       count(DISTINCT lower(trim(DESCRIPTION))) > 1 AS is_many
FROM allergies GROUP BY PATIENT"""


def allergies_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different allergies each patient has on record, whatever the case of their labels."""
    rows = _table(spark, tables_dir, "allergies").select("PATIENT", _folded("DESCRIPTION").alias("allergy"))
    return one_to_many(rows, "PATIENT", "allergy").withColumnRenamed("n_values", "n_allergies")


ENCOUNTER_TYPE_CLASSES_SQL = """SELECT DESCRIPTION, count(DISTINCT lower(trim(ENCOUNTERCLASS))) AS n_classes,
       count(DISTINCT lower(trim(ENCOUNTERCLASS))) > 1 AS is_many
FROM encounters GROUP BY DESCRIPTION"""


def encounter_type_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many encounter classes each encounter type occurs."""
    rows = _table(spark, tables_dir, "encounters").select("DESCRIPTION", _folded("ENCOUNTERCLASS").alias("class"))
    return one_to_many(rows, "DESCRIPTION", "class").withColumnRenamed("n_values", "n_classes")


def merged_site_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image object classes per body site once labels of the same site are merged.

    ``max_by_label`` is the most that one of the site's labels has on its own.
    """
    label = F.col("BODYSITE_DESCRIPTION")
    pairs = (_table(spark, tables_dir, "imaging_studies")
             .select(label_key(label).alias("site"), label.alias("label"), F.col("SOP_DESCRIPTION").alias("sop")).distinct())
    labels = pairs.groupBy("site", "label").agg(F.count("sop").alias("n")).groupBy("site").agg(
        F.count("label").alias("n_labels"), F.max("n").alias("max_by_label"))
    sites = pairs.select("site", "sop").distinct().groupBy("site").agg(F.count("sop").alias("n_values"))
    return (sites.join(labels, "site").select("site", "n_labels", "n_values", "max_by_label")
            .withColumn("is_many", F.col("n_values") > 1))


def encounter_reason_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter reasons, clinic visits included, that differ only in case, spacing or a trailing qualifier."""
    reasons = [_table(spark, tables_dir, t).select("REASONDESCRIPTION") for t in ("encounters", "clinic_visits")]
    counts = (reasons[0].union(reasons[1]).where(F.col("REASONDESCRIPTION").rlike(r"(?U)\S"))
              .groupBy("REASONDESCRIPTION").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("reason_key", label_key(F.col("REASONDESCRIPTION"))))
    shared = counts.groupBy("reason_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("reason_key")
    return counts.join(shared, "reason_key").select("reason_key", "REASONDESCRIPTION", "count")
