"""Label variants: listing shared first words and merging to canonical labels."""

from tableprofile.operators import label_variants, merge_label_variants

# Body-site labels made up for the test, with case, spacing and qualifier variants.
SITES = ["Chest region (body structure)"] * 5 + ["Chest region"] * 2 + [" Chest region", "chest region",
         "Knee joint (body structure)", "123", None, "Fußsohle", "fußsohle  (finding)"]


def test_label_variants(spark):
    df = spark.createDataFrame([(s,) for s in SITES], "site string")
    got = {(r.stem, r.site): r["count"] for r in label_variants(df, "site").collect()}
    assert got == {
        ("chest", "Chest region (body structure)"): 5,
        ("chest", "Chest region"): 2,
        ("chest", " Chest region"): 1,
        ("chest", "chest region"): 1,
        ("fußsohle", "Fußsohle"): 1,
        ("fußsohle", "fußsohle  (finding)"): 1,
    }


def test_merge_picks_most_frequent_and_is_stable(spark):
    df = spark.createDataFrame([(s,) for s in SITES], "site string")
    merged = {r.label: r.canonical_label for r in merge_label_variants(df, "site").collect()}
    assert merged["chest region"] == "Chest region (body structure)"
    assert merged[" Chest region"] == "Chest region (body structure)"
    assert merged["fußsohle  (finding)"] == "Fußsohle"
    assert merged["123"] == "123"
    assert None not in merged
    again = spark.createDataFrame([(v,) for v in merged.values()], "site string")
    assert {r.label: r.canonical_label for r in merge_label_variants(again, "site").collect()} == {
        v: v for v in merged.values()}


def test_a_label_that_is_only_a_qualifier_keeps_it(spark):
    df = spark.createDataFrame([("(finding)",), ("(disorder)",), ("Flu (disorder)",), ("flu",)], "v string")
    keys = {r.label: r.label_key for r in merge_label_variants(df, "v").collect()}
    assert keys == {"(finding)": "(finding)", "(disorder)": "(disorder)", "Flu (disorder)": "flu", "flu": "flu"}
