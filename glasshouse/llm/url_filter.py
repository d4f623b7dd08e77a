"""Judge page addresses by rules and by a small learned model.

The model is a logistic regression on hashed character trigrams of host and
path, fitted on a table of labelled addresses. Applying it and the rules takes
only built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells that trigrams are hashed to.
CELLS = 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case;
    empty without a ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _cells(part: Column, name: str) -> Column:
    """The cells of a text's trigrams, its ends marked."""
    chars = F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
    trigram = lambda i: F.concat(*[F.coalesce(F.get(chars, i + k), F.lit("")) for k in range(3)])
    spots = F.sequence(F.lit(0), F.greatest(F.size(chars) - 3, F.lit(0)))
    return F.transform(spots, lambda i: F.pmod(F.xxhash64(F.lit(name), trigram(i)), F.lit(CELLS)).cast("int"))


def _features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_cells", F.array_distinct(F.concat(_cells(F.col("host"), "host"), _cells(F.col("path"), "path"))))


@dataclass
class UrlModel:
    """Weight of each cell and the intercept; positive scores mean block."""

    weights: list[float]
    intercept: float


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Fit on ``labelled`` addresses, with ``url`` and a boolean ``blocked``.

    The table is small by design: a few thousand rows tell the two kinds
    apart. Rows with a null in either column are left out; without rows of both
    kinds the model allows everything.
    """
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return UrlModel([0.0] * CELLS, -1.0)
    vector = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: F.array_contains("_cells", i).cast("double"))
    data = _features(rows).select("label", array_to_vector(vector).alias("features"))
    model = LogisticRegression(regParam=0.01, maxIter=25, standardization=False).fit(data)
    return UrlModel([float(w) for w in model.coefficients.toArray()], float(model.intercept))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every page.

    ``rules`` are (verdict, host, start of path). A rule fits its host and all
    subdomains; of several that fit, the longest decides, and ``rule`` names it.
    Without one, ``rule`` is null and the model decides. A null address has an
    empty host and path, and is judged by the model like any other.
    """
    added = ("host", "path", "rule", "score", "verdict")
    rows = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in added],
                        host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    fitting = [F.when(
        ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path),
        F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, host, path in rules]
    found = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    weights = F.lit(model.weights)
    score = F.aggregate("_cells", F.lit(model.intercept), lambda total, cell: total + F.get(weights, cell))
    return (_features(rows).withColumn("_found", found).withColumn("score", score)
            .withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")))
            .drop("_found", "_cells"))
