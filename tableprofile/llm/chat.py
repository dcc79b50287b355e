"""Reply trees as training conversations, written and read back with built-in functions only.

Every path from a root to a leaf is one possible conversation. Paths are found
by self-joins that double their length each time, branches are ranked by the
mean score of their messages, and each chosen path becomes one text:

    [INST] role
    text [/INST]          for every other role
    <s>text</s>           for the assistant, whose text carries the loss

Marks that occur inside a role or text are broken up by a backslash after their
first character, and backslashes are doubled, so that the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved

ASSISTANT = "assistant"
MARK = r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])"
NODE = ["tree", "node"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({MARK})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``height`` (steps up from the leaf) for every node of every path.

    A parent that is null or missing makes a node a root. Replies in a circle
    have no root and are left out.
    """
    parents = nodes.where("parent IS NOT NULL").select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    up = saved(parents.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "replies")
    roots = nodes.select(*NODE).join(up, NODE, "left_anti")
    inner = up.select("tree", F.col("above").alias("node")).distinct()
    paths = saved(nodes.select(*NODE).join(inner, NODE, "left_anti")
                  .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")), "paths")
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest:
        higher = paths.join(up, NODE).select("tree", "leaf", F.col("above").alias("node"), F.col("height") + step)
        paths = saved(paths.union(higher), "paths")
        further = up.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        up = saved(up.join(further, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), "replies")
        if up.isEmpty():
            break
        step *= 2
    ended = paths.join(roots, NODE, "left_semi").select("tree", "leaf")
    return paths.join(ended, ["tree", "leaf"], "left_semi")


def format_conversations(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of every tree, each as one text.

    ``nodes`` has ``tree``, ``node`` (distinct in its tree), ``parent``, ``role``,
    ``text`` and ``score``. Null roles and texts count as empty, null scores as 0;
    equal paths go by the leaf's id. Returns ``tree``, ``leaf``, ``formatted`` and
    ``loss``, the spans of the text (start from 1, length) that carry the loss.
    """
    nodes = nodes.select("tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0)).alias("score"))
    paths = saved(root_to_leaf_paths(nodes), "paths")
    ranked = (paths.join(nodes.select(*NODE, "score"), NODE).groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
              .where(F.col("rank") <= branches).select("tree", "leaf"))
    chosen = paths.join(ranked, ["tree", "leaf"], "left_semi").join(nodes, NODE)
    answer = F.col("role") == ASSISTANT
    role = F.regexp_replace(escape(F.col("role")), "\n", "\\\\\n")
    piece = (F.when(answer, F.concat(F.lit("<s>"), escape(F.col("text")), F.lit("</s>")))
             .otherwise(F.concat(F.lit("[INST] "), role, F.lit("\n"), escape(F.col("text")), F.lit(" [/INST]"))))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    turns = (chosen.withColumn("piece", piece).withColumn("size", F.length("piece"))
             .withColumn("end", F.sum("size").over(before))
             .withColumn("span", F.when(answer, F.struct((F.col("end") - F.col("size") + 4).cast("int").alias("start"),
                                                         (F.col("size") - 7).alias("length")))))
    ordered = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct(-F.col("height"), "piece", "span"))).alias("t"))
    return ordered.select("tree", "leaf", F.array_join("t.piece", "").alias("formatted"),
                          F.filter("t.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        answer = piece.startswith("<s>")
        body = F.substring(piece, F.lit(8), F.length(piece) - 15)
        role = F.regexp_extract(body, r"(?s)^((?:[^\\\n]++|\\.)*+)\n", 1)
        return F.struct(
            F.when(answer, F.lit(ASSISTANT)).otherwise(unescape(role)).alias("role"),
            unescape(F.when(answer, F.substring(piece, F.lit(4), F.length(piece) - 7))
                     .otherwise(F.substring(body, F.length(role) + 2, F.length(body)))).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"(?<=\[/INST\])|(?<=</s>)"), lambda p: p != ""), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
