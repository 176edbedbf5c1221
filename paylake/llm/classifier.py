"""Quality classifier: a sparse ensemble of rules over text statistics.

Trees are fitted to labelled documents, and every path from a root to a node
becomes a rule: a conjunction of thresholds on statistics.  Logistic regression
with a lasso penalty gives most rules the weight zero (Friedman and Popescu,
2008).  The others compile into one column expression, so scoring is a scan
with built-in functions and no model has to be shipped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted to, at most.
TRAINING_ROWS = 20_000

_STEP = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; null reads as empty, and all are finite."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(signs: str) -> Column:
        return F.regexp_count(text, F.lit(signs)) / size

    words = F.split(F.trim(text), r"[ \t\n\x0B\f\r]+")
    lines = F.split(text, "\n")
    return {
        "length": F.length(text).cast("double"),
        "symbols": share(r"[#*$%&|<>{}\[\]\\^~_=+@]"),
        "capitals": share("[A-Z]"),
        "digits": share("[0-9]"),
        "word_length": size / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that all have to hold: ``(statistic, above, threshold)``."""

    terms: tuple[tuple[str, bool, float], ...]

    def holds(self, values: Column | Mapping[str, Column]) -> Column:
        result = F.lit(True)
        for name, above, threshold in self.terms:
            result &= values[name] > threshold if above else values[name] <= threshold
        return result


def tree_rules(description: str, names: Sequence[str]) -> list[Rule]:
    """The rule of every branch in a forest's printed form, each once."""
    path: list[tuple[str, bool, float]] = []
    rules: dict[Rule, None] = {}
    base = 0
    for line in description.splitlines():
        if line.strip().startswith("Tree "):
            path, base = [], len(line) - len(line.lstrip()) + 2
        elif match := _STEP.match(line):
            depth = len(match[1]) - base
            del path[depth:]
            path.append((names[int(match[3])], match[4] == ">", float(match[5])))
            rules[Rule(tuple(sorted(set(path))))] = None
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the sum."""

    base: float
    weights: Mapping[Rule, float]

    def score(self, text: Column) -> Column:
        """Score of a text; its statistics are worked out once for all rules."""
        values = F.struct(*[c.alias(n) for n, c in statistics(text).items()])
        return F.transform(F.array(values), self._of)[0]

    def _of(self, values: Column) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total += F.when(rule.holds(values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, names: Sequence[str], penalty: float = 0.001,
        trees: int = 12, depth: int = 3, seed: int = 7) -> RuleEnsemble:
    """Fit an ensemble to rows with the statistics ``names`` and ``label`` (0 or 1).

    Without both labels among the rows the score is constant: the smoothed
    share of label 1.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)), {})
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    values = {n: F.col(n) for n in names}
    marks = F.array(*[r.holds(values).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False,
                               maxIter=100)
    model = lasso.fit(labelled.select("label", array_to_vector(marks).alias("features")))
    return RuleEnsemble(float(model.intercept), {
        r: float(w) for r, w in zip(rules, model.coefficients) if w})


def training_rows(docs: DataFrame, labels: DataFrame, label: str,
                  most: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and ``label`` of at most ``most`` labelled documents.

    The documents with the smallest hashes of their ids are taken, so reruns
    take the same ones.  Rows without a label of 0 or 1 take no part.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", *[c.alias(n) for n, c in statistics(F.col("text")).items()])


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  most: int = TRAINING_ROWS) -> RuleEnsemble:
    """Ensemble learnt from the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")))
    rows = training_rows(docs, known, label, most).cache()
    try:
        return fit(rows, list(statistics(F.lit(""))))
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    All texts are scored by their statistics alone, empty and null ones
    included; repeated rows get equal scores.  An empty table gives no rows.
    """
    score = learn_quality(docs, labels).score(F.col("text"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    return docs.where(learn_quality(docs, labels).score(F.col("text")) >= threshold)
