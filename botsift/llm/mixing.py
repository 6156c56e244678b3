"""Mixing to target weights when documents belong to domains only in part.

A classifier, learned from a labelled table, gives each document a chance for every domain. A
document's rate is how often it is to appear. Projected gradient descent looks for rates, none
below a floor, whose expected tokens in each domain come closest to the targets.

The gradient of a document's rate depends on its chances and on one number for each domain. So a
step is one pass that adds up a number for each domain, and the rates need not be stored: they
follow from the steps' numbers, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.llm.tables import store
from botsift.llm.words import word_list

BUCKETS = 512


def letter_shares(text: str | None) -> tuple[np.ndarray, int]:
    """How often hashed runs of three bytes stand in the text, as shares, and its number of words."""
    words = word_list(text)
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    if not words:
        return np.zeros(BUCKETS), 0
    runs = (data[:-2] * 0x9E3779B1) ^ (data[1:-1] * 0x85EBCA77) ^ (data[2:] * 0xC2B2AE3D)
    counts = np.bincount((runs * np.uint32(0x27D4EB2F)) >> np.uint32(23), minlength=BUCKETS)
    return counts / len(runs), len(words)


@dataclass(frozen=True)
class Classifier:
    """Chances of each domain by multinomial logistic regression on ``letter_shares``."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def chances(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """One row of chances for each text, and the texts' numbers of words."""
        found = [letter_shares(t) for t in texts]
        shares = np.stack([s for s, _ in found]) if found else np.zeros((0, BUCKETS))
        odds = shares @ self.weights.T + self.intercepts
        odds = np.exp(odds - odds.max(1, keepdims=True, initial=-np.inf))
        return odds / odds.sum(1, keepdims=True), np.array([n for _, n in found], np.int64)


def examples(documents: DataFrame, labels: DataFrame, domain: str, most: int = 5000) -> DataFrame:
    """``(doc_id, text, domain)`` of up to ``most`` documents that ``labels(doc_id)`` lists.

    A hash of the ids picks them before any text is read. The column ``domain`` of
    ``documents`` names what they belong to.
    """
    chosen = labels.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col(domain).alias("domain"))


def fit_classifier(labelled: DataFrame, domains: tuple[str, ...]) -> Classifier:
    """Learn from ``labelled(doc_id, text, domain)``, a table of bounded size such as ``examples`` gives.

    Rows with a null or with a domain that isn't asked for are passed over, and a repeated id
    counts once. A domain without rows gets no chance, unless none has any: then all are as likely.
    """

    @F.pandas_udf("array<double>")
    def shares(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_shares(t)[0] for t in texts])

    rows = labelled.select("doc_id", "text", "domain").dropna().where(F.col("domain").isin(*domains))
    rows = rows.select("doc_id", F.struct("domain", shares("text").alias("shares")).alias("example"))
    rows = store(rows.groupBy("doc_id").agg(F.min("example").alias("example")).select("example.*"), "domain-examples")
    known = sorted(r[0] for r in rows.select("domain").distinct().collect())
    weights, intercepts = np.zeros((len(domains), BUCKETS)), np.full(len(domains), -50.0 if known else 0.0)
    if len(known) == 1:
        intercepts[domains.index(known[0])] = 0
    if len(known) > 1:
        number = F.array_position(F.array(*map(F.lit, known)), F.col("domain")).cast("double") - 1
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(
            rows.select(number.alias("label"), array_to_vector("shares").alias("features")).coalesce(1)
        )
        at = [domains.index(d) for d in known]
        weights[at], intercepts[at] = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    return Classifier(domains, weights, intercepts)


def rates(chances: np.ndarray, steps: list[np.ndarray], floor: float) -> np.ndarray:
    """The documents' rates after these steps; each is the domains' pull at that time.

    Between steps, rates swing on in the direction of the last change (Nesterov's momentum).
    """
    rate = ahead = np.ones(len(chances))
    swing = 1.0
    for pull in steps:
        last, rate = rate, np.maximum(floor, ahead - chances @ pull)
        after = (1 + np.sqrt(1 + 4 * swing**2)) / 2
        ahead, swing = rate + (swing - 1) / after * (rate - last), after
    return ahead if len(steps) == 0 else np.maximum(floor, ahead)


@dataclass(frozen=True)
class Mixer:
    """Fitted rates, and what the documents give in each domain with and without them."""

    classifier: Classifier
    steps: list[np.ndarray]
    floor: float
    before: dict[str, float]
    after: dict[str, float]
    targets: dict[str, float]
    #: Whether every domain's share of all tokens came within the tolerance of its target.
    reached: bool

    def measure(self, text: Column) -> Column:
        """``(n_tokens, chances, rate)`` of a text; ``chances`` are in the order of the domains."""
        classifier, steps, floor = self.classifier, self.steps, self.floor

        @F.pandas_udf("n_tokens long, chances array<double>, rate double")
        def measured(texts: pd.Series) -> pd.DataFrame:
            chances, n = classifier.chances(texts)
            return pd.DataFrame({"n_tokens": n, "chances": list(chances), "rate": rates(chances, steps, floor)})

        return measured(text)


def copies(rate: Column, *by: str) -> Column:
    """A whole number of copies whose mean over many rows is ``rate``; equal rows get the same."""
    return F.floor(rate + F.pmod(F.xxhash64(*by), F.lit(1 << 20)) / (1 << 20)).cast("int")


def fit_rates(
    documents: DataFrame,
    labelled: DataFrame,
    weights: dict[str, float],
    floor: float = 0.0,
    tolerance: float = 1e-3,
    most_steps: int = 60,
) -> Mixer:
    """Fit rates for ``documents(text)`` so that domains have these shares of all tokens.

    ``labelled(doc_id, text, domain)`` teaches the domains. A token is a white-space separated
    word. With a ``floor`` of 1, every document appears at least once, and the total grows as far as the
    domain with the largest surplus needs; otherwise the total stays the same. It ends once every
    share is within ``tolerance``, or after ``most_steps``: a domain without documents can't be
    filled. ``reached`` tells which. Null and empty texts have no tokens and the rate of an average text. Other columns are
    ignored, repeated rows count each, and an empty table gives rates of 1.
    """
    domains = tuple(sorted(weights))
    classifier = fit_classifier(labelled, domains)
    names = [f"d{k}" for k in range(len(domains))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances, n = classifier.chances(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(n), *map(pa.array, chances.T)], ["n", *names])

    schema = ", ".join(f"{x} double" for x in names)
    measured = store(documents.select("text").mapInArrow(measure, "n long, " + schema), "domain-chances")

    def totals(steps: list[np.ndarray], squares: bool = False) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chances = np.stack([batch[x].to_numpy() for x in names], 1)
                weighed = batch["n"].to_numpy()[:, None] * chances
                if squares:
                    rows = weighed.T @ chances
                else:
                    rows = (rates(chances, steps, floor)[:, None] * weighed).sum(0, keepdims=True)
                rows = np.column_stack([np.arange(len(rows), dtype=float), rows])
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T)], ["row", *names])

        summed = measured.mapInArrow(add, "row double, " + schema).groupBy("row").agg(*[F.sum(x).alias(x) for x in names])
        rows = [list(r)[1:] for r in summed.orderBy("row").collect()]
        return np.round(np.array(rows or np.zeros((1, len(names)))), 3)

    before = totals([])[0]
    share = np.array([weights[d] for d in domains], float) / (sum(weights.values()) or 1)
    needed = max([before.sum(), *(floor * b / s for b, s in zip(before, share) if s)])
    wanted, steps, now = needed * share, [], before
    if needed:
        reach = max(np.linalg.eigvalsh(totals([], squares=True)).max() / needed, 1e-9)
        while np.abs(now - wanted).max() > tolerance * needed and len(steps) < most_steps:
            steps.append((now - wanted) / needed / reach)
            now = totals(steps)[0]
    held = lambda values: dict(zip(domains, map(float, values)))
    return Mixer(classifier, steps, floor, held(before), held(now), held(wanted), bool(np.abs(now - wanted).max() <= tolerance * needed))
