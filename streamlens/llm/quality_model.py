"""Quality classifier: a sparse ensemble of readable rules over text statistics.

A small random forest proposes rules: every path from a root to a node is a
conjunction of limits on statistics.  A lasso logistic regression over the
rules keeps few of them and weighs them.  The result is a Spark column, a
logistic function of weighted conditions, so any number of texts is scored in
one pass without user functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE, text_of, white_words, written

SAMPLE = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002
STATISTICS = ("n_words", "word_chars", "capital_share", "symbol_share", "mark_share", "lone_mark_share",
              "distinct_share", "adjacent_share", "line_share")


def statistics(text: str = "text") -> tuple[Column, Column]:
    """(words, values): the words of a text column, and an expression over columns
    ``t`` (the text) and ``w`` (its words) that gives the statistics as a struct."""
    kept = lambda pattern: F.length(F.regexp_replace("t", pattern, "")).cast("double")
    n = F.size("w").cast("double")
    chars = F.length("t").cast("double")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    solid = kept(WHITE)
    repeats = F.aggregate("w", F.struct(F.lit("").alias("last"), F.lit(0).alias("n")), lambda a, w: F.struct(
        w.alias("last"), (a["n"] + (a["last"] == w).cast("int")).alias("n")), lambda a: a["n"])
    values = {
        "n_words": n,
        "word_chars": share(solid, n),
        "capital_share": share(kept(r"[^\p{Lu}]+"), solid),
        "symbol_share": share(kept(r"[^#*$%&|<>=~^_@\\/+{}\[\]]+"), solid),
        "mark_share": share(kept(r"[^\p{P}]+"), solid),
        "lone_mark_share": share(F.size(F.filter("w", lambda w: (F.length(w) == 1) & w.rlike(r"[\p{P}\p{S}]"))).cast("double"), n),
        "distinct_share": share(F.size(F.array_distinct("w")).cast("double"), n),
        "adjacent_share": share(repeats.cast("double"), n),
        "line_share": share(chars - kept("\n"), n),
    }
    return white_words(text_of(text)), F.struct(*[values[k].alias(k) for k in STATISTICS])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc, stats): each row of ``docs`` as a struct, with the statistics of its whole text."""
    words, values = statistics(text)
    return (docs.select(F.struct("*").alias("doc"), text_of(text).alias("t"), words.alias("w"))
            .select("doc", values.alias("stats")))


@dataclass(frozen=True)
class Limit:
    """A statistic at most (or above) a value."""
    statistic: str
    value: float
    above: bool

    def column(self, stats: str) -> Column:
        value = F.col(f"{stats}.{self.statistic}")
        return value > self.value if self.above else value <= self.value


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of limits, and the score's constant part."""
    constant: float
    rules: tuple[tuple[float, tuple[Limit, ...]], ...]

    def score(self, stats: str = "stats") -> Column:
        """Probability of label 1 as one column over a struct of statistics."""
        total = F.lit(self.constant)
        for weight, limits in self.rules:
            total = total + F.when(_all(limits, stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _all(limits: tuple[Limit, ...], stats: str) -> Column:
    return reduce(Column.__and__, [limit.column(stats) for limit in limits])


def tree_rules(tree) -> set[tuple[Limit, ...]]:
    """The paths from the root of a fitted tree to each of its other nodes."""
    found = set()

    def walk(node, path: frozenset) -> None:
        if path:
            found.add(tuple(sorted(path, key=lambda x: (x.statistic, x.above, x.value))))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            for above, child in ((False, node.leftChild()), (True, node.rightChild())):
                walk(child, path | {Limit(STATISTICS[split.featureIndex()], split.threshold(), above)})

    walk(tree._call_java("rootNode"), frozenset())
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """(stats, label) of about ``most`` labelled documents at most, drawn by a hash of doc_id.

    ``labels`` has doc_id and label; rows without either are left out.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("double"))
    rate = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(rate * (1 << 20)))
    named = drawn.select(F.col("doc_id").alias("of"), "label")
    joined = with_statistics(docs.select("doc_id", "text").join(F.broadcast(named), F.col("doc_id") == F.col("of")))
    return joined.select("stats", F.col("doc.label").alias("label"))


def fit(sample: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 7) -> RuleModel:
    """Learn rules and weights from (stats, label).

    With one label only, or none, the model has no rules and gives its share
    (a half without any rows).
    """
    sample = written(sample, "quality_sample")
    n, ones = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0.0, float(n)):
        return RuleModel(0.0 if not n else math.copysign(10.0, ones - 0.5), ())
    vector = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=max(1, min(20, n // 100)),
                                    featureSubsetStrategy="onethird").fit(
        vector.transform(sample.select("stats.*", "label")))
    rules = sorted(set().union(*map(tree_rules, forest.trees)), key=repr)
    if not rules:
        return RuleModel(math.log(ones / (n - ones)), ())
    names = [f"r{i}" for i in range(len(rules))]
    held = sample.select("label", *[_all(limits, "stats").cast("double").alias(c) for c, limits in zip(names, rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(held).select("features", "label"))
    return RuleModel(float(lasso.intercept), tuple(
        (float(w), limits) for w, limits in zip(lasso.coefficients.toArray(), rules) if abs(w) > 1e-6))


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> RuleModel:
    """Fit on a bounded sample: ``most`` is the expected number of labelled documents used."""
    return fit(labelled_sample(docs, labels, most))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(doc, score) for every row of ``docs``; null and empty texts are scored by their statistics too."""
    return with_statistics(docs).select("doc", model.score().alias("score"))
