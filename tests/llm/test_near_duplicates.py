"""Test weighted MinHash, connected components, and clustering against an all-pairs reference."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import shingles
from holdfast.llm.components import connected_components
from holdfast.llm.documents import WORD_PATTERN
from holdfast.llm.jobs import near_duplicate_classes
from holdfast.llm.near_duplicates import (
    NearDuplicateRules,
    drop_near_duplicates,
    mark_near_duplicates,
)
from holdfast.llm.tables import read_corpus_table
from holdfast.llm.weighted_minhash import WeightedMinHashSampler
from holdfast.runtime import create_small_df
from tests.llm.corpus import (
    replace_words,
    create_docs_df,
    generate_text,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support.results import to_sorted_tuples


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Cluster documents by computing the weighted Jaccard similarity of all pairs."""
    bags = {}
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, text.lower())
        bags[doc_id] = Counter(
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        )
    distinct_bags = {text: bags[doc_id] for doc_id, text in rows}.values()
    distinct_doc_freq = Counter(shingle for bag in distinct_bags for shingle in bag)
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    n_distinct = len(distinct_bags)
    k = math.sqrt(len(distinct_bags))
    min_idf = (1 + math.log((n_distinct + k) / (1 + k))) / 3
    idf = {
        s: max(1 + math.log((n_distinct + k) / (n + k)), min_idf)
        for s, n in distinct_doc_freq.items()
    }
    vectors = {
        d: {s: (1 + math.log(n)) * idf[s] for s, n in bag.items()}
        for d, bag in bags.items()
    }
    shared = {d: {s for s in bag if doc_freq[s] > 1} for d, bag in bags.items()}
    totals = {d: sum(vector.values()) for d, vector in vectors.items()}

    clusters = {d: {d} for d in bags}
    for a, b in itertools.combinations([d for d in bags if shared[d]], 2):
        intersection = sum(
            min(vectors[a][s], vectors[b][s]) for s in shared[a] & shared[b]
        )
        if intersection >= 0.8 * (totals[a] + totals[b] - intersection):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (d, min(clusters[d]), len(clusters[d]), d > min(clusters[d]))
        for d in sorted(bags)
    ]


@pytest.mark.parametrize("size", [3, 2000])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(1 << 48, size=size).astype(np.uint64)
    weights_a = rng.lognormal(1, 1, size)
    weights_b = weights_a * rng.lognormal(0, 0.7, size)
    sampler = WeightedMinHashSampler(4000, seed=1)
    collision_rate = np.mean(
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[::-1], weights_b[::-1])
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)


def test_connected_components_on_long_chain_and_large_star(spread_spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    actual = to_sorted_tuples(
        connected_components(
            create_small_df(spread_spark, edges, "node long, other long")
        )
    )
    assert actual == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(rows)


def test_splitting_a_group_into_tiles_preserves_all_edges(spread_spark, monkeypatch):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 8000)
    rng = random.Random(0)
    original = generate_text(0, 200)
    texts = [original] * 20 + [generate_text(n, 30) for n in range(1, 200)]
    # Edits accumulate in each branch, so its edges form a chain that may not reach the original.
    for branch in range(25):
        text = original
        for step in range(3):
            text = replace_words(
                text,
                *rng.sample(range(200), rng.randint(1, 3)),
                mark=f"{branch}.{step}.",
            )
            texts.append(text)
    rows = list(enumerate(rng.sample(texts, len(texts))))
    # One sample per band puts nearly all variants into the same LSH buckets as the original.
    rules = NearDuplicateRules(bands=12, samples_per_band=1, tile_bytes=20_000)
    actual = mark_near_duplicates(create_docs_df(spread_spark, rows), rules).drop(
        "text"
    )
    assert to_sorted_tuples(actual) == brute_force_clusters(rows)


def test_near_duplicate_stays_in_cluster_with_many_exact_duplicates(spark):
    text = generate_text(0, 70)
    rows = enumerate([text] * 300 + [replace_words(text, 35)])
    clusters = mark_near_duplicates(create_docs_df(spark, rows))
    assert set(to_sorted_tuples(clusters, "class_id", "class_size")) == {(0, 301)}


@pytest.mark.parametrize("n_documents", [51_000, 15_000_000, 10**10])
def test_one_edit_in_100_common_words_meets_threshold_at_any_corpus_size(n_documents):
    common_idf, rare_idf = shingles._idf(np.array([n_documents / 3, 1]), n_documents)
    assert (
        91 * common_idf / (96 * common_idf + 5 * rare_idf)
        >= NearDuplicateRules().threshold
    )


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    footer = generate_text(0, 400)
    rows = [(n, f"{generate_text(n, 30)} {footer}") for n in range(1, 60)]
    assert (
        mark_near_duplicates(create_docs_df(spark, rows))
        .where("class_size > 1")
        .collect()
        == []
    )


def test_marks_and_drops_duplicates_in_edge_case_rows(spread_spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "two other words"),
        (None, text),
        (7, text),
        (7, text),
        (8, replace_words(text, 99)),
        (8, generate_text(3, 50)),
        (9, long_text),
        (10, replace_words(long_text, 5, 150_000)),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spread_spark, rows),
        "class_id",
        "copy",
        "rest",
        "text_hash",
        "a.b",
    )
    marked = to_sorted_tuples(
        mark_near_duplicates(docs), "doc_id", "class_id", "class_size", "is_duplicate"
    )
    singletons = [(n, n, 1, False) for n in (1, 2, 3, 6, 8)]
    representatives = [
        (4, 4, 2, False),
        (7, 7, 4, False),
        (7, 7, 4, False),
        (9, 9, 2, False),
    ]
    duplicates = [
        (5, 4, 2, True),
        (None, 7, 4, True),
        (8, 7, 4, True),
        (10, 9, 2, True),
    ]
    assert Counter(marked) == Counter(singletons + representatives + duplicates)

    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and count_text_shuffles(deduplicated) == 1
    )
    assert to_sorted_tuples(deduplicated, "doc_id", "class_id") == [
        (n, "mine") for n in (1, 2, 3, 4, 6, 7, 8, 9)
    ]


def test_handles_empty_input_and_null_text(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_docs_df(spark, [(1, None)])).collect() == [
        (1, None)
    ]
