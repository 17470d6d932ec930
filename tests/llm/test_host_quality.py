"""Tests for quality counts (against brute force and SQL) and host failure rate shrinkage."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.documents import WORD_PATTERN
from holdfast.llm.host_quality import (
    fit_beta_prior,
    evaluate_quality,
    compute_quality_signals,
)
from holdfast.llm.jobs import document_quality
from holdfast.runtime import create_small_df
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.results import get_expected_result, to_sorted_tuples


def brute_force_text_stats(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "😀#\xa0<\t", "\r\x0b"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(1, 100_000) + " " + generate_text(1, 50),
    ]
    texts += [
        "".join(rng.choices(fragments, [9, 9, 9, 3, 1, 1, 1], k=n)) for n in range(120)
    ]
    signals_df = compute_quality_signals(
        with_conflicting_columns(
            create_docs_df(spark, enumerate(texts)), "words", "lines"
        ),
        "words",
    )
    assert not uses_python_udf(signals_df)
    assert to_sorted_tuples(signals_df) == [
        (n, "mine", *brute_force_text_stats(text or "")) for n, text in enumerate(texts)
    ]


def test_sample_counts_match_sql_reference(spark, sample_dir):
    expected = get_expected_result(sample_dir, "document_quality_counts")
    assert to_sorted_tuples(
        document_quality(spark, sample_dir), *expected.column_names
    ) == to_sorted_tuples(expected)


def test_blocks_failing_host_only_with_sufficient_sample_size(spread_spark):
    good_text = generate_text(1, 20)
    bad_text = generate_text(1, 19)
    counts_by_host = {"farm": (45, 5), "unlucky": (2, 1), None: (30, 1)} | {
        f"h{n}": (2, 18) for n in range(40)
    }
    rows = [
        (None, text, host)
        for host, (n_bad, n_good) in counts_by_host.items()
        for text in [bad_text] * n_bad + [good_text] * n_good
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spread_spark, rows, "site string"), "host", "kept"
    )
    result = evaluate_quality(docs_df, "site").collect()
    assert len(result) == len(rows)
    assert {row.host for row in result if row.host_blocked} == {"farm"}
    assert all(
        row.kept == (not row.base_failed and row.host != "farm") for row in result
    )
    assert all(
        row.failed_rules == ["too_short"] * (row.n_words == 19) for row in result
    )


def test_beta_prior_fit_is_robust_to_large_outlier_host(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    hosts = [
        *zip(sizes, rng.binomial(sizes, rng.beta(2, 8, 4000)), strict=True),
        (10**9, 10**9),
    ]
    prior = fit_beta_prior(
        create_small_df(spark, hosts, "documents long, failures long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_handles_empty_input_and_single_host(spark):
    assert (
        evaluate_quality(create_docs_df(spark, [], "site string"), "site").collect()
        == []
    )
    row = evaluate_quality(
        create_docs_df(spark, [(1, generate_text(1, 30), "a")], "site string"), "site"
    ).first()
    assert (row.host_failure_rate, row.kept) == (0, True)
