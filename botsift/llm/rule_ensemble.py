"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Each path from a root is a rule, a conjunction of
comparisons. Logistic regression with a lasso penalty gives the rules weights, most of them zero.
What is left is one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.tables import store
from botsift.llm.target_likeness import SPACE, words

Rule = tuple[tuple[str, str, float], ...]


def with_statistics(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the statistics of ``text`` that rules compare, and give their names."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    share = lambda count, of: count / F.greatest(of, F.lit(1))
    held = documents.withColumns({"_words": words(F.col("text")), "_lines": F.split(text, "\n")})
    n_words, n_chars = F.size("_words"), F.length(text)
    statistics = {
        "n_words": n_words.cast("double"),
        "word_length": share(without(SPACE), n_words),
        "distinct_words": share(F.size(F.array_distinct("_words")), n_words),
        "distinct_lines": share(F.size(F.array_distinct("_lines")), F.size("_lines")),
        "symbols": share(n_chars - without("#*$%&|<>{}[]\\^~=_@"), n_words),
        "exclamations": share(n_chars - without("!?"), n_words),
        "stops": share(n_chars - without(".,;:"), n_words),
        "digits": share(n_chars - without("0123456789"), n_chars),
        "capitals": share(n_chars - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), n_chars),
    }
    return held.withColumns(statistics).drop("_words", "_lines"), list(statistics)


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The distinct paths, inner ones included, in the printed form of a forest."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, str, float]] = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [x for x in path if x[0] < depth]
            path.append((depth, names[int(found[2])], found[3], float(found[4])))
            rules[tuple(x[1:] for x in path)] = None
    return list(rules)


def condition(rule: Rule) -> Column:
    tests = [F.col(name) <= value if sign == "<=" else F.col(name) > value for name, sign, value in rule]
    whole = tests[0]
    for test in tests[1:]:
        whole &= test
    return whole


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept, on the log-odds scale."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The chance of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(
    documents: DataFrame, labels: DataFrame, most: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001
) -> RuleEnsemble:
    """Learn from up to ``most`` rows of ``labels(doc_id, label)``, picked by a hash of their ids.

    Rows with a null are passed over. With labels of one class only, every score is that class's.
    """
    sample = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    measured, names = with_statistics(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    rows = store(measured.select("doc_id", "label", *names), "statistics").coalesce(1).sortWithinPartitions("doc_id")
    classes = [r[0] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleEnsemble(50.0 if classes == [1.0] else -50.0, ())
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        share = rows.agg(F.avg("label")).first()[0]
        return RuleEnsemble(50.0 if share >= 0.5 else -50.0, ())
    held = rows.drop("features").select("label", *[condition(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(held)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held.select("label", "features"))
    kept = tuple((rules[k], w) for k, w in enumerate(model.coefficients.toArray().tolist()) if w)
    return RuleEnsemble(float(model.intercept), kept)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents(doc_id, text)``.

    Null and empty texts are scored by the statistics of no words. Repeated rows are scored each,
    other columns are ignored, and an empty table gives no rows.
    """
    measured, names = with_statistics(documents.select("doc_id", "text"))
    return (
        measured.drop("text")
        .withColumn("score", model.score())
        .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def accepted(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """The rows of ``documents`` that score at least one half, with all their columns."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return with_statistics(rows)[0].where(model.score() >= 0.5).select("row.*")
