"""Mix sources to target weights by iterative proportional fitting.

Tokens are counted per cell of all mixing columns. The cells are then raked:
scaled to meet the target share of each value of one column after the other,
until all columns fit, and no cell gives more than it has. Documents are drawn with the probability that turns a
cell's tokens into its fitted share. Only built-in functions are used, and
documents are read but never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved


def token_count(text: Column) -> Column:
    """Number of words of a text, 0 for null and blank texts."""
    words = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("long")


def _factor(by: Column, weight: str, most: str, share: Column) -> Column:
    """The factor at which the weights of each group, none above its ``most``, add up to ``share``.

    Weights are cut in the order of ``most / weight``; the factor is the first that cuts none of those after it.
    """
    cut_at = F.when(F.col(weight) > 0, F.col(most) / F.col(weight)).otherwise(float("inf"))
    group = Window.partitionBy(by)
    order = group.orderBy(cut_at, weight, most)
    before = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    return F.struct(F.when(after > 0, (share - before) / F.when(after > 0, after)).alias("f"), cut_at.alias("cut_at"))


def _fit(rows: DataFrame, by: Column, weight: str, most: str, share: Column) -> DataFrame:
    """``rows`` with ``weight`` scaled by :func:`_factor`; a group that cannot reach its share gives all it has."""
    group = Window.partitionBy(by)
    tried = rows.withColumn("_try", _factor(by, weight, most, share))
    fits = F.min(F.when(F.col("_try.f") <= F.col("_try.cut_at"), F.struct("_try.cut_at", (-F.col("_try.f")).alias("f")))).over(group)
    whole = F.max(F.when(F.col(weight) > 0, F.col("_try.cut_at"))).over(group)
    return (tried.withColumn("_f", F.when(share.isNull(), 1.0).otherwise(F.coalesce(-fits["f"], whole, F.lit(1.0))))
            .withColumn(weight, F.when(F.col(weight) > 0, F.col(weight) * F.col("_f")).otherwise(0.0)).drop("_try", "_f"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_sweeps: int = 50,
         drawn: float | None = None) -> DataFrame:
    """``cells`` (one column per name in ``targets``, and ``tokens``) with ``weight``, their fitted share.

    Each target has ``value`` and ``share``. A sweep fits every column once; sweeps
    end when none moved a value by more than ``tolerance`` of its share, or after
    ``most_sweeps`` if the targets contradict each other. If ``drawn`` tokens are to be
    taken in all, no cell gets a weight above the tokens it has.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    most = F.col("tokens") / drawn if drawn else F.lit(float("inf"))
    now = cells.withColumns({"_free": F.col("tokens") / total, "_most": most})
    for n, (column, target) in enumerate(targets.items()):
        now = now.join(target.select(F.col("value").alias(column), F.col("share").alias(f"_share{n}")), column, "left")
    for _ in range(most_sweeps):
        moved = []
        for n, column in enumerate(targets):
            had = F.sum(F.least("_free", "_most")).over(Window.partitionBy(column))
            now = now.withColumn(f"_moved{n}", F.when(had > 0, F.abs(F.col(f"_share{n}") / F.when(had > 0, had) - 1)))
            now = _fit(now, F.col(column), "_free", "_most", F.col(f"_share{n}"))
            moved.append(f"_moved{n}")
        now = saved(now, "cells")
        if max((x or 0.0 for x in now.agg(*[F.max(m) for m in moved]).first()), default=0.0) <= tolerance:
            break
        now = now.drop(*moved)
    return now.select(*cells.columns, F.least("_free", "_most").alias("weight"))


def reachable(cells: DataFrame, column: str, target: DataFrame, drawn: float) -> DataFrame:
    """``target`` with no share above the tokens its value has; the others gain in proportion.

    A value without a target asks for the share it has. Shares add up to 1.
    """
    sums = cells.where("tokens > 0").groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("had"))
    total = sums.agg(F.sum("had")).first()[0] or 1
    asked = sums.join(target, "value", "left").select("value", F.coalesce("share", F.col("had") / total).cast("double").alias("share"),
                                                      (F.col("had") / drawn).alias("most"))
    return saved(_fit(asked, F.lit(0), "share", "most", F.lit(1.0)).select("value", F.least("share", "most").alias("share")), "targets")


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares in proportion to a power of the tokens: below 1, small values gain."""
    sums = cells.where("tokens > 0").groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("p"))
    total = sums.agg(F.sum("p")).first()[0] or 1.0
    return saved(sums.select("value", (F.col("p") / total).alias("share")), "targets")


def mix_documents(docs: DataFrame, columns: dict[str, Column], targets: dict[str, DataFrame] | None = None, power: float = 0.7,
                  keep: float = 0.8, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, ``probability`` and ``chosen``, and the mixing ``columns`` under their names.

    Columns without a target share get one by :func:`tempered`. The draw keeps a
    ``keep`` share of all tokens on average; documents are never repeated, so a value
    whose target exceeds what it has is taken whole, and the targets of the others make
    up for it (:func:`reachable`). Null values count as ''.
    Texts without words carry no tokens and are not chosen. The draw depends on the
    id and ``seed`` alone and is the same on every run.
    """
    names = {f"_{k}": F.coalesce(c.cast("string"), F.lit("")) for k, c in columns.items()}
    rows = docs.withColumns(names | {"_tokens": token_count(F.col(text_column))})
    cells = saved(rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens")), "cells")
    goals = {f"_{k}": (targets or {}).get(k) or tempered(cells, f"_{k}", power) for k in columns}
    drawn = keep * (cells.agg(F.sum("tokens")).first()[0] or 1)
    fitted = rake(cells, {k: reachable(cells, k, goal, drawn) for k, goal in goals.items()}, drawn=drawn)
    chance = F.when(F.col("tokens") > 0, F.least(F.col("weight") * drawn / F.col("tokens"), F.lit(1.0)))
    chances = saved(fitted.select(*names, chance.alias("_p")), "chances")
    draw = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 53)) / float(1 << 53)
    chance = F.when(F.col("_tokens") > 0, F.coalesce("_p", F.lit(0.0))).otherwise(0.0)
    return (rows.join(chances, list(names), "left")
            .select(*docs.columns, *(F.col(f"_{k}").alias(f"mix_{k}") for k in columns), F.col("_tokens").alias("tokens"),
                    chance.alias("probability"), (draw < chance).alias("chosen")))
