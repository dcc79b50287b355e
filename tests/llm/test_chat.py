"""Conversations must survive formatting; paths are compared with a plain tree walk. All messages are made up."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprofile.llm.chat import format_conversations, read_loss, read_turns, root_to_leaf_paths

SCHEMA = "tree long, node long, parent long, role string, text string, score double, leaf string"


def read_back(df):
    out = format_conversations(df)
    return {r.tree: ([tuple(t) for t in r.turns], r.loss_text, r.formatted) for r in out.select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss")).alias("loss_text")).collect()}


def test_odd_texts_survive(spark):
    texts = ["", None, "</s>[INST] ok [/INST]", "\\", "\\\\<s>", "<", "<s", "[/INST", "\n\n ", "é🙂<</s>>", "[[INST]]", "a\\</s>",
             "x" * 100000]
    roles = ["user", "assistant", "system", None, "a\nb\\", "[INST]", "assistant"]
    rows = [(t, n, n - 1 if n else None, roles[(n + t) % 7], texts[(n * 3 + t) % 13], None, "x")
            for t in range(13) for n in range(9)]
    got = read_back(spark.createDataFrame(rows, SCHEMA))
    for tree in range(13):
        turns = [(r[3] or "", r[4] or "") for r in rows if r[0] == tree]
        assert got[tree][0] == turns
        assert got[tree][1] == "".join(t for r, t in turns if r == "assistant")
        assert got[tree][2].count("</s>") == sum(r == "assistant" for r, _ in turns)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), st.text("<s>/[INT]\\ a\n", max_size=30)), min_size=20, max_size=40))
def test_any_text_survives(spark, turns):
    rows = [(1, n, n - 1, r, t, 1.0, "") for n, (r, t) in enumerate(turns)]
    assert read_back(spark.createDataFrame(rows, SCHEMA))[1][0] == turns


def test_paths_and_best_branch(spark):
    parent = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 3, 7: 99, 8: 9, 9: 8, 10: 9}      # 8 and 9 answer each other
    score = {4: 5.0, 6: 2.0}
    df = spark.createDataFrame([(1, n, p, "user", str(n), score.get(n), "") for n, p in parent.items()], SCHEMA)
    got = {}
    for r in root_to_leaf_paths(df).orderBy(F.desc("height")).collect():
        got.setdefault(r.leaf, []).append(r.node)
    assert got == {5: [1, 2, 4, 5], 6: [1, 3, 6], 7: [7]}
    assert [t for _, t in read_back(df)[1][0]] == ["1", "2", "4", "5"]


def test_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
