"""Test the run-length index and repeated passage removal against brute-force references."""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import repeats
from holdfast.llm.jobs import repeated_passages
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.run_length_index import RunLengthIndex, build_suffix_array
from holdfast.llm.tables import read_corpus_table
from tests.llm.corpus import create_docs_df, generate_text, with_conflicting_columns


def build_index(strings: list[bytes], horizon: int) -> RunLengthIndex:
    data = np.frombuffer(b"".join(strings), np.uint8)
    return RunLengthIndex(data, np.array([len(string) for string in strings]), horizon)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removed[i : i + length] = True
        n_spans = (np.diff(removed.astype(int), prepend=0) == 1).sum()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results[doc_id, len(text), removed.sum(), n_spans, kept_bytes] += 1
    return results


def remove_repeats_with_spark(spark, rows: list[tuple], **limits: int) -> Counter:
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "spans", "start", "bytes", "text_hash"
    )
    result = remove_repeats(docs, **limits).collect()
    assert all(row.start == row.text_hash == "mine" for row in result)
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_bytes) for r in result
    )


@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    index = build_index(strings, horizon=9)
    match_lengths = np.maximum(*index.matching_statistics())
    suffixes = {
        start + i: string[i:]
        for start, string in zip(index.starts, strings, strict=True)
        for i in range(len(string))
    }
    for position, suffix in suffixes.items():
        lcp_lengths = [
            len(os.path.commonprefix([suffix, s]))
            for p, s in suffixes.items()
            if p != position
        ]
        assert match_lengths[position] == min(max(lcp_lengths, default=0), 9)


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(1, 300).encode()
    assert build_index([text] * 50, 400).n_runs <= build_index([text], 400).n_runs + 50


@pytest.mark.parametrize("n_symbols", [1, 2, 256, 1 << 30])
@pytest.mark.parametrize(
    ("period", "size"), [(1, 0), (5, 17), (3, 1 << 15), (9_000, 70_000)]
)
def test_suffix_array_is_sorted_for_repetitive_text(n_symbols, period, size):
    pattern = np.random.default_rng(period).integers(1, n_symbols + 1, period)
    text = np.append(np.resize(pattern, size), 0).astype(np.int32)
    text[:size:11_003] += 1
    suffixes = build_suffix_array(text)
    assert sorted(suffixes) == list(range(len(text)))
    # Suffixes are sorted if they are ordered by first symbol, then by the rank of the remainder.
    rank = np.append(np.argsort(suffixes), -1)
    keys = list(zip(text[suffixes].tolist(), rank[suffixes + 1].tolist(), strict=True))
    assert keys == sorted(keys)


def test_peak_memory_for_duplicates_is_under_sixty_times_input_size():
    strings = [generate_text(n, 500).encode() for n in range(20)] * 5
    tracemalloc.start()
    try:
        build_index(strings, 400).matching_statistics()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 60 * sum(map(len, strings))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert remove_repeats_with_spark(spark, rows) == brute_force_remove_repeats(
        rows, 400
    )


def test_edge_cases_and_boundary_lengths_match_brute_force(spread_spark):
    passage = generate_text(1, 100)
    duplicate_text = generate_text(2, 100)
    long_text = generate_text(3, 30_000, "de")
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"({passage[:399]})"),
        (4, "a" * 400),
        (5, "b" * 401),
        (6, "xy" * 70_000),
        (7, long_text + long_text[59_000:61_500] + "!"),
        (7, generate_text(4, 100)),
        *[(8, duplicate_text)] * 3,
        (None, passage[400:650]),
        (None, passage[650:]),
        (9, passage[400:]),
        (10, None),
        (11, ""),
    ]
    assert remove_repeats_with_spark(spread_spark, rows) == brute_force_remove_repeats(
        rows, 400
    )


def test_splits_skewed_keys_without_losing_matches(spark, monkeypatch):
    max_shard_sizes = []

    def match_spy(shards, min_length, original_match=repeats._match):
        sizes = (
            shards.selectExpr("shard", "length(bytes) AS n")
            .groupBy("shard")
            .sum("n")
            .collect()
        )
        max_shard_sizes.append(max((n for _, n in sizes), default=0))
        return original_match(shards, min_length)

    monkeypatch.setattr(repeats, "_match", match_spy)
    rng = random.Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=12))

    rows = [
        (n, f"{generate_noise()}a common passage{generate_noise()}") for n in range(600)
    ]
    actual = remove_repeats_with_spark(spark, rows, min_length=20, shard_bytes=2000)
    assert actual == brute_force_remove_repeats(rows, 20)
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 5 * 2000


def test_shard_sizes_stay_bounded_with_skewed_keys(spark):
    # One `home` key fills thirty shards, and thirty more keys fill one shard each.
    segments = spark.range(60_000).selectExpr(
        "id AS place",
        "id AS text_hash",
        "greatest(id div 1000, 29) AS home",
        "0 first",
        "1 end",
    )
    shards = (
        repeats._assign_shards(segments, min_length=10, shard_bytes=10_000)
        .groupBy("shard")
        .sum("size")
    )
    sizes = [size for _, size in shards.collect()]
    assert sum(sizes) == 600_000 and max(sizes) < 12_000


def test_kept_text_drops_partial_utf8_characters(spark):
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    docs = create_docs_df(
        spark, [(1, "1 shared text é"), (2, "2 shared text è!"), (3, None)]
    )
    result = (
        remove_repeats(docs, min_length=7)
        .select("doc_id", "kept_text", "kept_bytes")
        .collect()
    )
    assert sorted(result) == [(1, "1", b"1\xa9"), (2, "2!", b"2\xa8!"), (3, None, b"")]


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert remove_repeats_with_spark(spark, []) == Counter()
    with pytest.raises(ValueError, match="min_length"):
        remove_repeats(create_docs_df(spark, []), min_length=400, shard_bytes=1000)


def test_short_passage_of_over_fifty_words_is_flagged_but_not_removed(spark, tmp_path):
    # The numbered words are synthetic test data.
    passage, at_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in (("é", 51), ("b", 50))
    )
    texts = [
        f"one {passage}\ntwo",
        f"{passage}  three",
        f"four {at_limit}",
        f"{at_limit} five",
    ]
    texts += [f"glued{passage}", "x" * 401, None, ""]
    create_docs_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = repeated_passages(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.has_repeated_passage, row.n_removed) for row in rows} == {
        n: (n in (0, 1, 5), 401 if n == 5 else 0) for n in range(len(texts))
    }


def test_flags_match_brute_force_ngram_counts(spread_spark):
    # The texts are synthetic random word sequences.
    rng = random.Random(4)
    vocabulary = ["ab", "ba", "ü", "cde", "f\t", "gh\n", "i", "jk", "l"]
    rows = [(n, " ".join(rng.choices(vocabulary, k=n % 40))) for n in range(300)]
    long_text = " ".join(f"w{n}" for n in range(70_000))
    rows += [
        rows[39],
        (None, "m n o p q r"),
        (None, "m n o p q r s"),
        (-1, long_text),
        (-2, long_text[-41:]),
    ]

    def extract_ngrams(text: str) -> list[str]:
        words = list(re.finditer(r"\S+", text))
        return [
            text[a.start() : b.end()] for a, b in zip(words, words[5:], strict=False)
        ]

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    expected = Counter(
        (n, text, any(counts[ngram] > 1 for ngram in extract_ngrams(text)))
        for n, text in rows
    )
    assert 20 < sum(flag for _, _, flag in expected) < 200
    actual = repeats.flag_repeats(
        create_docs_df(spread_spark, rows), min_words=6
    ).collect()
    assert (
        Counter((row.doc_id, row.text, row.has_repeated_passage) for row in actual)
        == expected
    )


def test_compares_ngrams_only_for_documents_that_can_change_a_flag(
    spread_spark, monkeypatch
):
    compared_doc_ids = []

    def word_runs_spy(
        texts, n_words, min_length, original_word_runs=repeats._repeated_word_runs
    ):
        compared_doc_ids.extend(row.doc_id for row in texts.collect())
        return original_word_runs(texts, n_words, min_length)

    monkeypatch.setattr(repeats, "_repeated_word_runs", word_runs_spy)
    # The numbered words are synthetic test data.
    long_text, short_text = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 500), ("b", 51))
    )
    rows = [
        (1, long_text),
        (None, long_text),
        (2, f"{long_text} {short_text}"),
        (3, short_text),
        (3, long_text),
        (4, "alone"),
    ]
    actual = repeats.flag_repeats(create_docs_df(spread_spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.text, r.has_repeated_passage, r.n_removed) for r in actual
    ) == {
        (n, text, n != 4, len(long_text) if long_text in text else 0): 1
        for n, text in rows
    }
    assert set(compared_doc_ids) == {2, 3}
