"""Document quality rules, and blocking of hosts with a high failure rate.

If most of a host's pages fail, the rest are probably low quality too, but three bad pages are too
small a sample to block a host. Each host's failure rate is therefore shrunk towards a beta prior
estimated from all hosts. Implemented entirely in Spark SQL. Texts are read once, and only counts
are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count_if,
    flatten,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.documents import WORD_PATTERN, find_all_matches, null_to_empty
from holdfast.llm.scratch import materialise
from holdfast.operators.skew import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

# Prior strength ranges from one document up to this cap, used when hosts differ only by chance.
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. The first two fields are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterised by its mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    def posterior_mean(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_quality(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality signals, failed rules and host status for each input row.

    Adds ``base_failed``, ``failed_rules`` (rule names), the smoothed ``host_failure_rate``,
    ``host_blocked`` and ``kept`` to the output of :func:`compute_quality_signals`. A document is
    kept if it passes every rule and its host is not blocked. For web pages, pass
    ``url_host("url")`` as the host. Documents with a null host get a null rate and are evaluated on
    the document rules only. Duplicate rows are counted separately.
    """
    signals = materialise(
        _with_failed_rules(compute_quality_signals(docs, host), rules)
    )
    has_failed = size("failed_rules") > 0
    host_counts = materialise(
        signals.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if(has_failed).alias("failures"))
    )
    smoothed_rate = fit_beta_prior(host_counts).posterior_mean(
        col("failures"), col("documents")
    )
    host_rates = host_counts.select("host", smoothed_rate.alias("host_failure_rate"))
    is_blocked = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    salted_signals = signals.withColumn(
        "lot", F.hash("doc_id", "n_words", "word_chars")
    )
    return lookup_join(
        salted_signals, host_rates, "host", spread_by="lot", how="left"
    ).select(
        *signals.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~has_failed & ~is_blocked).alias("kept"),
    )


def compute_quality_signals(docs: DataFrame, host: Column | str) -> DataFrame:
    """Return ``doc_id``, ``host`` and counts over the full text (0 if it is null or empty).

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by an eight-word window that occurs more than once.
    """
    lines = F.filter(
        split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenised = docs.select(
        "doc_id",
        (col(host) if isinstance(host, str) else host).alias("host"),
        regexp_count(null_to_empty("text"), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        lines.alias("lines"),
        find_all_matches("text", WORD_PATTERN).alias("words"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
    }
    return _with_repeat_starts(tokenised).select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fit_beta_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to per-host ``failures`` out of ``documents`` by the method of moments.

    Hosts are weighted equally, so one very large host cannot dominate the prior. Sampling variance
    is first subtracted from the observed variance of the rates. If the variance cannot be
    estimated, for example with a single host, the prior has a strength of one document.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_counts.agg(
        avg(failure_rate), var_samp(failure_rate), avg(1 / col("documents"))
    ).first()
    if variance is None or mean_inverse_size == 1 or mean in (0, 1):
        return BetaPrior(mean or 0.0, 1.0)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, 1.0), _MAX_PRIOR_STRENGTH))


def _with_failed_rules(signals: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    min_mean_length, max_mean_length = rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    return signals.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repeated_words"],
            "failed_rules": failed_rules,
        }
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``repeat_starts``, the sorted offsets of the ``words`` windows that occur more than once.

    Windows are compared by 64-bit hash within each text. Each step uses a separate ``withColumn``,
    because Spark would otherwise re-evaluate the expression wherever the next step references it.
    """
    windows = col("windows")
    df = df.withColumn("windows", transform("words", lambda word: xxhash64(word)))
    window_size = 1
    while window_size < REPEAT_WINDOW_WORDS:
        shift = min(window_size, REPEAT_WINDOW_WORDS - window_size)
        n_windows = greatest(size(windows) - shift, lit(0))
        slices = F.slice(windows, 1, n_windows), F.slice(windows, 1 + shift, n_windows)
        df = df.withColumn("windows", zip_with(*slices, lambda a, b: xxhash64(a, b)))
        window_size += shift

    # Skip the sort for texts with no repeated window, which is the common case.
    has_repeat = size(array_distinct(windows)) < size(windows)
    indexed_windows = transform(
        windows, lambda key, start: struct(key.alias("key"), start.alias("start"))
    )
    df = df.withColumn(
        "windows", when(has_repeat, sort_array(indexed_windows)).otherwise(array())
    )
    duplicate_start_pairs = zip_with(
        windows,
        _array_tail(windows),
        lambda a, b: when(a.key == b.key, array(a.start, b.start)).otherwise(array()),
    )
    return df.withColumn("repeat_starts", sort_array(flatten(duplicate_start_pairs)))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    word_counts = zip_with(
        starts, _array_tail(starts), lambda a, b: least(b - a, lit(REPEAT_WINDOW_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, size(values))
