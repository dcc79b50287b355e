"""Document quality by hierarchical empirical Bayes.

A classifier gives each document a probability of being good from its own text.
Documents of one site tend to be alike, so these probabilities are also averaged
per host and per path; sites with few documents are shrunk towards the level
above, as strongly as the sites' own spread suggests. A document's odds are
those of its text times those by which its site departs from the corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.storage import saved

STYLE = ["bad_words", "capitals", "signs", "digits", "variety", "repeated_lines", "log_length"]
EDGE = 1e-4             # probabilities stay this far from 0 and 1


def telling_words(labelled: DataFrame, most: int = 200, least_texts: int = 5, ratio: float = 8.0) -> list[str]:
    """Words that are ``ratio`` times as common in bad texts as in good ones, the most widespread first."""
    totals = labelled.agg(F.sum("good").alias("g"), F.count("*").alias("n")).first()
    good, bad = float(totals.g or 0), float((totals.n or 0) - (totals.g or 0))
    words = labelled.select("good", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    seen = words.groupBy("word").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b"))
    telling = seen.where((F.col("b") >= least_texts) & (F.col("b") * (good + 1) > ratio * (F.col("g") + 1) * (bad + 1)) & (F.col("word") != ""))
    return [r.word for r in telling.orderBy(F.desc("b"), "word").limit(most).collect()]


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def features(docs: DataFrame, words: list[str]) -> DataFrame:
    """``docs`` with a number for each trait of style; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.length(text) + 1
    listed = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    share = {"capitals": "[^A-Z]", "signs": r"[\p{L}\p{N}\s.,]", "digits": "[^0-9]"}
    return (docs.withColumn("w", _words(text)).withColumn("l", F.split(text, "\n"))
            .withColumns({k: F.length(F.regexp_replace(text, v, "")) / size for k, v in share.items()})
            .withColumns({"bad_words": F.least(F.size(F.array_intersect("w", listed)), F.lit(3)).cast("double"),
                          "variety": F.size(F.array_distinct("w")) / F.sqrt(F.size("w").cast("double")),
                          "repeated_lines": 1 - F.size(F.array_distinct("l")) / F.size("l"), "log_length": F.log(size)})
            .drop("w", "l"))


def text_evidence(docs: DataFrame, labelled: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``evidence``, the probability that a text is good.

    ``labelled`` has ``text`` and ``good`` (0 or 1). The classifier is fitted on a
    hash sample of about ``sample_rows`` of its rows; without examples of both kinds
    every text gets the same evidence.
    """
    total = labelled.count()
    share = min(1.0, sample_rows / max(total, 1))
    some = saved(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
                 .select("text", F.col("good").cast("double").alias("good")), "labelled")
    kinds = {r.good: r["count"] for r in some.groupBy("good").count().collect()}
    if len(kinds) < 2:
        return docs.withColumn("evidence", F.lit(float(next(iter(kinds), 1.0))) * (1 - 2 * EDGE) + EDGE)
    words = telling_words(some)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=STYLE, outputCol="features"),
        LogisticRegression(labelCol="good", regParam=1e-4, maxIter=50),
    ]).fit(saved(features(some, words).select("good", *STYLE), "features"))
    # The model's formula as built-in functions: no vectors are built for the whole corpus.
    model = fitted.stages[-1]
    scored, odds = features(docs, words), F.lit(float(model.intercept))
    for name, weight in zip(STYLE, model.coefficients.toArray().tolist()):
        odds = odds + F.col(name) * weight
    good = 1 / (1 + F.exp(-odds))
    return scored.select(*docs.columns, F.least(F.greatest(good, F.lit(EDGE)), F.lit(1 - EDGE)).alias("evidence"))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, levels: list[str]) -> tuple[DataFrame, float]:
    """Shrunk mean evidence per site (all ``levels`` together), and the mean of the corpus.

    The pseudo-count of a level follows from the variance between its sites, less
    what documents alone would cause.
    """
    base = scored.agg(F.avg("evidence")).first()[0]
    base = 0.5 if base is None else base
    above = None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sites = scored.groupBy(keys).agg(F.sum("evidence").alias("s"), F.count("*").alias("n"), F.var_pop("evidence").alias("v"))
        if above is None:
            sites = sites.withColumn("prior", F.lit(base))
        else:
            same = [F.col(f"low.{k}").eqNullSafe(F.col(f"up.{k}")) for k in keys[:-1]]
            sites = sites.alias("low").join(above.alias("up"), same).select("low.*", F.col("up.posterior").alias("prior"))
        sites = saved(sites, "sites")
        spread = sites.where("n > 1").agg(
            F.avg(F.pow(F.col("s") / F.col("n") - F.col("prior"), 2) - F.col("v") / (F.col("n") - 1)).alias("between"),
            F.avg("v").alias("within")).first()
        between, within = spread.between or 0.0, spread.within or 0.0
        weight = within / between if between > 1e-9 else 1e9
        above = sites.select(*keys, ((F.col("s") + weight * F.col("prior")) / (F.col("n") + weight)).alias("posterior"))
    return saved(above, "sites"), base


def judge_documents(docs: DataFrame, labelled: DataFrame, levels: dict[str, Column], id_column: str = "doc_id",
                    threshold: float = 0.4, sample_rows: int = 20_000) -> DataFrame:
    """One row per document: the id, ``evidence``, ``site_posterior``, ``posterior`` and ``kept``.

    ``levels`` names the parts of a site from host to path; null is a site of its
    own. ``labelled`` has the id and ``good``; ids must be distinct. Null and empty
    texts are judged like any other. ``kept`` means a posterior of at least ``threshold``.
    """
    examples = docs.select(id_column, "text").join(labelled.where("good IS NOT NULL").select(id_column, "good"), id_column)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                       *(c.alias(f"site_{n}") for n, c in levels.items()))
    names = [f"site_{n}" for n in levels]
    scored = saved(text_evidence(rows, examples.select(F.coalesce("text", F.lit("")).alias("text"), "good"), sample_rows)
                   .select("id", *names, "evidence"), "evidence")
    sites, base = site_posteriors(scored, names)
    same = [F.col(f"d.{n}").eqNullSafe(F.col(f"s.{n}")) for n in names]
    odds = _logit(F.col("evidence")) + _logit(F.least(F.greatest("s.posterior", F.lit(EDGE)), F.lit(1 - EDGE))) - _logit(
        F.least(F.greatest(F.lit(base), F.lit(EDGE)), F.lit(1 - EDGE)))
    return (scored.alias("d").join(sites.alias("s"), same)
            .select(F.col("id").alias(id_column), "evidence", F.col("s.posterior").alias("site_posterior"),
                    (1 / (1 + F.exp(-odds))).alias("posterior"))
            .withColumn("kept", F.col("posterior") >= threshold))
