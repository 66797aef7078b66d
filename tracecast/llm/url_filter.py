"""Allow or block web addresses: explicit rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It learns from a small labelled table of addresses (``url``, ``blocked``),
so it catches hosts that no rule names yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAM_SIZES = (3, 4, 5)
THRESHOLD = 0.8  # a good page lost costs more than a bad one kept
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``action`` ("allow" or "block") for ``host`` and its subdomains, under paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty for a null or an address without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``action``; null if none does.

    Of equally long rules the one with the longer host wins, then the smaller name.
    """
    fitting = []
    for r in sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fitting.append(F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"))))
    nothing = F.lit(None).cast("struct<rule:string,action:string>")
    return F.coalesce(*fitting, nothing)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text between boundary signs; ``mark`` keeps host and path apart."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n))))

    return F.concat(*[of_size(n) for n in GRAM_SIZES])


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_grams(url_host(F.col("_url")), "h"), _grams(url_path(F.col("_url")), "p")))


def train_url_classifier(labelled: DataFrame, l2: float = 0.01) -> PipelineModel:
    """Fit the classifier on columns ``url`` and ``blocked`` (boolean).

    Rows with a null in either column teach nothing and are left out.  The table
    must hold at least one row.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    rows = _with_grams(rows.select(F.col("url").alias("_url"), F.col("blocked").cast("double").alias("_label")))
    stages = [
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            predictionCol="_prediction",
            regParam=l2,
            maxIter=100,
        ),
    ]
    return Pipeline(stages=stages).fit(rows)


def filter_urls(urls: DataFrame, rules: list[UrlRule], model: PipelineModel, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every row's ``url``; adds ``host``, ``path``, ``rule``, ``verdict`` and ``p_blocked``.

    ``verdict`` is the rule's action or, where no rule fits, ``block`` from
    ``threshold`` on.  A null address or one without ``://`` has an empty host and
    path, fits no rule and is judged like any other.  Input columns with the names
    of the added ones are replaced; all others stay, and so does every repeated row.
    """
    added = ["host", "path", "rule", "verdict", "p_blocked"]
    kept = [c for c in urls.columns if c not in added]
    inner = urls.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col("url").alias("_url"))
    scored = model.transform(_with_grams(inner)).withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    scored = scored.withColumn("p_blocked", vector_to_array("_probability")[1])
    scored = scored.withColumn("_fit", first_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("_fit.action", F.when(F.col("p_blocked") >= threshold, "block").otherwise("allow"))
    return scored.select("_row.*", "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"), "p_blocked")
