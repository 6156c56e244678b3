"""URL filter: host rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in the names of hosts that are to be blocked, and of hosts to be allowed.
BLOCKED_WORDS = (
    "casino bet bets betting poker slots jackpot lottery win pills pharmacy viagra cheap replica "
    "adult porn xxx sex escort ads adserver track tracker tracking click banner spam farm seo "
    "payday loans free crack warez torrent"
).split()
ALLOWED_WORDS = (
    "news library science school city garden travel history music kitchen research weather museum "
    "health sport docs forum wiki university theatre nation books journal art film nature radio "
    "culture physics village county market bridge river mountain harbour thread other earth rain"
).split()
SECTIONS = ("/en/{}", "/de/{}.html", "/fr/{}/", "/es/{}", "/articles/{}", "/{}")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of example addresses, ``(url, blocked)``, two words to a host.

    As on the web, most of them are to be allowed.
    """
    rows = []
    for words, blocked, steps in ((BLOCKED_WORDS, 1.0, (1, 3, 7)), (ALLOWED_WORDS, 0.0, (1, 3, 5, 7, 11, 13))):
        pairs = itertools.chain(*(zip(words, words[k:] + words[:k]) for k in steps))
        for k, (one, two) in enumerate(pairs):
            host = f"{('www.', '', 'm.', 'blog.')[k % 4]}{one}{'-' if blocked or k % 3 else ''}{two}.example.{('com', 'org', 'net')[k % 3]}"
            rows.append((f"https://{host}{SECTIONS[k % 6].format(k * 37 + 11)}", blocked))
    return spark.createDataFrame(rows, "url string, blocked double")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract("url", address, k), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def _ngrams(text: Column, name: str, sizes: tuple[int, ...]) -> list[Column]:
    return [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1))),
            lambda i, n=n: F.concat(F.lit(name), text.substr(i, F.lit(n))),
        )
        for n in sizes
    ]


def ngram_buckets(buckets: int) -> Column:
    """Hashed, distinct substrings of the host, and of the path with its digits made alike."""
    host = F.concat(F.lit("^"), F.regexp_replace("host", r"\.example\.\w+$", ""), F.lit("$"))
    path = F.concat(F.regexp_replace("path", r"\d+", "0"), F.lit("$"))
    ngrams = F.concat(*_ngrams(host, "h", (3, 4, 5)), *_ngrams(path, "p", (3,)))
    return F.array_distinct(F.transform(ngrams, lambda g: F.pmod(F.xxhash64(g), F.lit(buckets)).cast("int")))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with a weight for each bucket of hashed n-grams."""

    intercept: float
    weights: tuple[float, ...]

    def p_blocked(self) -> Column:
        """The chance that the page at ``host`` and ``path`` is to be blocked."""
        table = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        odds = F.aggregate(ngram_buckets(len(self.weights)), F.lit(self.intercept), lambda s, b: s + F.get(table, b))
        return 1 / (1 + F.exp(-odds))


def fit(labelled: DataFrame, buckets: int = 1 << 14) -> UrlModel:
    """Learn ``blocked`` from ``labelled(url, blocked)``, a table that fits one task."""
    names = F.transform(ngram_buckets(buckets), lambda b: b.cast("string"))
    rows = with_host_and_path(labelled).select("blocked", names.alias("names")).coalesce(1)
    counter = CountVectorizer(inputCol="names", outputCol="features", binary=True, vocabSize=buckets).fit(rows)
    model = LogisticRegression(labelCol="blocked", regParam=0.002, maxIter=50).fit(counter.transform(rows))
    weights = [0.0] * buckets
    for name, weight in zip(counter.vocabulary, model.coefficients.toArray().tolist()):
        weights[int(name)] = round(weight, 6)
    return UrlModel(float(model.intercept), tuple(weights))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: dict[str, str],
    threshold: float = 0.5,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, p_blocked)`` for every row of ``pages(page_id, url)``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and the hosts
    below it, for paths that start with the rule's; the longest one that fits decides. Without a
    rule, a page is blocked if the model gives at least ``threshold``. A null url, or one without
    ``://``, has an empty host and path, and the model judges those. Repeated rows are judged
    each; other columns are ignored; an empty table gives no rows.
    """
    judged = with_host_and_path(pages.select("page_id", "url")).withColumn("p_blocked", fit(labelled).p_blocked())
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        rule = F.when(fits, F.lit(name)).otherwise(rule)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when(F.col("p_blocked") >= threshold, "block").otherwise("allow")
    return (
        judged.withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "p_blocked")
    )
