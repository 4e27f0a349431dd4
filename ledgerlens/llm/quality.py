"""Quality classifier: a sparse ensemble of rules over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text's form, not its words; 0 where nothing is there."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    lines = F.split(text, "\n")

    def share(letters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, letters, ""))) / chars

    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "lines": F.size(lines) / chars,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "upper": share(r"\p{Lu}+"),
        "digits": share("[0-9]+"),
        "stops": share("[.,;:?'\"()-]+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:?'\"()-]+"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a conjunction of (statistic, is it above, threshold)."""

    rules: tuple[frozenset[tuple[str, bool, float]], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: frozenset[tuple[str, bool, float]]) -> Column:
    """Whether all conditions of a rule are met, as a column."""
    met = F.lit(True)
    for name, above, threshold in sorted(rule):
        met = met & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return met


def _paths(node, names: list[str], path: frozenset = frozenset()):
    """Every path from the root of a tree to one of its nodes, as a rule."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        condition = names[split.featureIndex()], float(split.threshold())
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            yield from _paths(child, names, path | {(condition[0], above, condition[1])})


def fit_rules(rows: DataFrame, statistics: list[str], label: str, sample: int = 20_000,
              trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 5) -> RuleModel:
    """Learn rules from about ``sample`` labelled rows of ``rows``.

    Small trees propose conjunctions; a logistic regression with an absolute
    penalty weighs them and leaves most at zero.  Rows without a label teach
    nothing.  With labels of one kind only, or none, the model has no rules and
    gives that label's probability, or one half.
    """
    rows = rows.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *statistics)
    n, ones = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or ones in (0, n):
        return RuleModel((), (), 0.0 if not n else 10.0 if ones else -10.0)
    if n > sample:
        rows = rows.sample(sample / n, seed)
    rows = rows.withColumn("features", array_to_vector(F.array(*statistics))).coalesce(8).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.5).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), statistics)},
                   key=sorted)
    met = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules]))
                      .alias("features")).cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(met)
    met.unpersist()
    rows.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if w]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))
