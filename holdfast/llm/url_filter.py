"""Allow or block URLs using logistic regression on hashed character n-grams of host and path.

A blocklist covers only the hosts it lists, whereas n-grams generalise from a few labelled URLs to
similar hosts and paths. Features and scores are Spark SQL expressions, so classifying URLs is a
single projection with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from holdfast.llm.descent import minimise_lbfgs
from holdfast.llm.documents import bind_once, null_to_empty
from holdfast.runtime import nested_literal

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GRADIENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class UrlRule:
    """Overrides the model for a host and its subdomains when the URL path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        features = _features(host, path, len(self.weights) - 1)

        def compute_margin(weights: Column) -> Column:
            return aggregate(
                features, lit(0.0), lambda acc, x: acc + weights[x.bucket] * x.value
            )

        return 1 / (
            1
            + exp(
                -bind_once(
                    nested_literal(self.weights, "array<double>"), compute_margin
                )
            )
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lower-cased.
    """
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 16,
    penalty: float = 0.03,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit a model to ``url`` and boolean ``blocked``, with an L2 ``penalty`` on the summed loss.

    The hashed features of at most ``max_examples`` rows, sampled by URL hash, are collected to the
    driver. Unlabelled rows are ignored and duplicate rows are not deduplicated. With no labels,
    the model always predicts a probability of 0.5.
    """
    sample = labelled.where("blocked IS NOT NULL").orderBy(xxhash64("url"), "blocked")
    features = _features(url_host("url"), url_path("url"), buckets)
    examples = (
        sample.limit(max_examples)
        .select(col("blocked").cast("double"), features.alias("features"))
        .select("blocked", "features.bucket", "features.value")
        .collect()
    )
    if not examples:
        return UrlModel((0.0,) * (buckets + 1))
    labels, bucket_lists, value_lists = zip(*examples, strict=True)
    example_idx = np.repeat(
        np.arange(len(labels)), [len(bucket_ids) for bucket_ids in bucket_lists]
    )
    targets = np.array(labels)
    values = np.concatenate(value_lists)
    used_buckets, feature_idx = np.unique(
        np.concatenate(bucket_lists), return_inverse=True
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.bincount(example_idx, weights[feature_idx] * values)
        loss = np.sum(
            np.logaddexp(0, margin) - margin * targets
        ) + penalty / 2 * np.sum(weights**2)
        residuals = np.exp(-np.logaddexp(0, -margin)) - targets
        gradient = (
            np.bincount(feature_idx, residuals[example_idx] * values, len(weights))
            + penalty * weights
        )
        return loss / len(targets), gradient / len(targets)

    weights = np.zeros(buckets + 1)
    weights[used_buckets] = minimise_lbfgs(
        objective, np.zeros(len(used_buckets)), _GRADIENT_TOLERANCE
    )
    return UrlModel(tuple(weights.tolist()))


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to block rules. If none matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. Rules are
    inlined into the query plan, so keep the list short. A URL that is null or lacks ``://`` has an
    empty host and path and is scored by the intercept alone. Every row is classified independently,
    including very long and duplicate URLs.
    """
    host, path = col("host"), col("path")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in ranked_rules]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in ranked_rules]
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        df.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def _features(host: Column, path: Column, buckets: int) -> Column:
    """Build sparse (``bucket``, ``value``) features. Host and path n-grams may share a bucket."""
    intercept = struct(lit(buckets).alias("bucket"), lit(1.0).alias("value"))
    return concat(
        _hash_ngrams("host", host, buckets),
        _hash_ngrams("path", path, buckets),
        array(intercept),
    )


def _hash_ngrams(field: str, text: Column, buckets: int) -> Column:
    """Hash a field's character n-grams into an L2-normalised vector of distinct buckets.

    Normalising each field keeps a long path from outweighing the host. All digits are mapped to 0
    to avoid overfitting to the ids and dates in a small training set.
    """
    padded = concat(lit("^"), regexp_replace(text, "[1-9]", "0"), lit("$"))
    ngrams = concat(
        *(
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
            for n in NGRAM_LENGTHS
        )
    )

    def l2_normalise(bucket_ids: Column) -> Column:
        value = F.pow(size(bucket_ids), -0.5).alias("value")
        return transform(
            bucket_ids, lambda bucket: struct(bucket.alias("bucket"), value)
        )

    hashed = transform(ngrams, lambda ngram: pmod(F.hash(lit(field), ngram), buckets))
    return bind_once(array_distinct(hashed), l2_normalise)
