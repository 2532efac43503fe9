"""Allow or block pages by their addresses, with rules and boosted trees.

Rules name hosts and paths. Where none fits, gradient-boosted trees judge the
address itself: its length and depth, digits, entropy, parameters, and how
often labelled addresses with the same host suffix were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpline.llm.sampling import even_sample
from chirpline.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``address`` is a host and the start of a path, such as ``example.org/en/``."""

    verdict: str
    address: str


def split_url(url: Column) -> Column:
    """``host`` (A to Z in lower case) and ``path``; both empty without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return F.struct(host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``(verdict, address)``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.address)):
        own_host, slash, own_path = rule.address.partition("/")
        fit = ((host == own_host) | F.endswith(host, F.lit("." + own_host))) & F.startswith(path, F.lit(slash + own_path))
        fits = F.when(fit, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.address).alias("address"))).otherwise(fits)
    return fits


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    letters = F.array_distinct(F.split(text, ""))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / size
    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    count = lambda of, what: (F.length(of) - F.length(F.replace(of, F.lit(what)))).cast("double")
    return {
        "length": F.length(text).cast("double"),
        "depth": count(path, "/"),
        "labels": count(host, "."),
        "hyphens": count(host, "-"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "entropy": entropy,
        "parameters": count(text, "=") + count(text, "&"),
    }


class UrlModel(NamedTuple):
    """Trees and suffix statistics; without trees, ``default`` is the verdict for all."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked: float
    default: str


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _assembled(urls: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    features = _features(F.col("url"), F.col("host"), F.col("path"))
    joined = urls.withColumn("suffix", _suffix(F.col("host"))).join(suffixes, "suffix", "left")
    columns = joined.withColumns(features | {"suffix_blocked": F.coalesce("suffix_blocked", F.lit(blocked))})
    return VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features").transform(columns)


def fit_urls(labelled: DataFrame, sample: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """Train on labelled addresses: ``url``, ``host``, ``path`` and ``verdict``.

    Suffix statistics cover all of them. The trees see about ``sample``
    different addresses at most, shared evenly between the verdicts and weighted
    by how common each verdict is. If there are no examples of both verdicts,
    the model gives the only one there is, or else allows.
    """
    labelled = saved(labelled.select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("label")))
    blocked = labelled.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    # One made-up average address for each suffix keeps rare suffixes near the mean.
    rate = (F.sum("label") + blocked) / (F.count("*") + 1)
    suffixes = saved(labelled.groupBy(_suffix(F.col("host")).alias("suffix")).agg(rate.alias("suffix_blocked")))
    if blocked in (0.0, 1.0):
        return UrlModel(None, suffixes, blocked, "block" if blocked else "allow")
    chosen = even_sample(labelled, "label", F.col("url"), sample)
    given, drawn = ({r.label: r["count"] for r in rows.groupBy("label").count().collect()} for rows in (labelled, chosen))
    weight = F.when(F.col("label") == 1, given[1.0] / drawn[1.0]).otherwise(given[0.0] / drawn[0.0])
    examples = _assembled(chosen, suffixes, blocked).select("features", "label", weight.alias("weight"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, maxBins=32, weightCol="weight").fit(saved(examples))
    return UrlModel(model, suffixes, blocked, "allow")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", sample: int = 20_000) -> DataFrame:
    """Judge every page's address.

    The addresses that rules settle are the labelled examples for the rest.
    Returns one row per row of ``pages``: the identifier under its own name,
    ``host``, ``path``, ``rule`` (the address of the rule that fits, else null)
    and ``verdict``, ``allow`` or ``block``. A null address, or one without a
    scheme, has an empty host and path and is judged like others.
    """
    parts = split_url(F.coalesce(F.col(url_col), F.lit("")))
    urls = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), parts.alias("parts")).select("page", "url", "parts.*")
    urls = urls.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    settled = urls.where("fit is not null").withColumn("verdict", F.col("fit.verdict"))
    model = fit_urls(settled, sample)
    if model.trees is None:
        judged = urls.withColumn("verdict", F.coalesce("fit.verdict", F.lit(model.default)))
    else:
        scored = model.trees.transform(_assembled(urls, model.suffixes, model.blocked))
        judged = scored.withColumn("verdict", F.coalesce("fit.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")))
    return judged.select(F.col("page").alias(id_col), "host", "path", F.col("fit.address").alias("rule"), "verdict")
