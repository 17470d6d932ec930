"""Test source mixing: targets, permutations, and consistency between blocks and reported usage."""

from collections import Counter

import numpy as np
import pytest

from holdfast.llm import mixing
from holdfast.llm.documents import find_all_matches
from holdfast.llm.jobs import source_mix_usage
from holdfast.llm.mixing import MixRules, allocate_capped_targets, plan_mix
from holdfast.llm.permutations import permute
from tests.llm.corpus import create_docs_df, with_conflicting_columns
from tests.support.results import get_expected_result, to_sorted_tuples

WEIGHTS = {"big": 1, "small": 5, None: 1, "wordless": 9}
RULES = MixRules(volume=1.2, block_words=7, shard_blocks=40)


def numbered(doc_id: int, n_words: int) -> str:
    return "\t" + " \n".join(f"{doc_id}:{n}" for n in range(n_words))


ROWS = [
    *((n, numbered(n, n % 23), "big") for n in range(200)),
    (200, numbered(200, 3000), "big"),
    *((n, numbered(n, 30), "small") for n in range(300, 310)),
    *[(None, numbered(400, 1500), None)] * 2,
    (500, None, "wordless"),
    (501, " ", "wordless"),
    (600, numbered(600, 50), "unwanted"),
]


@pytest.fixture(scope="module")
def mix(spread_spark):
    docs = with_conflicting_columns(
        create_docs_df(spread_spark, ROWS, "source string"),
        "size",
        "block",
        "offset",
        "rank",
    )
    mix_plan = plan_mix(docs, WEIGHTS, RULES)
    return mix_plan.usage().collect(), sorted(mix_plan.blocks().collect())


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1024, 5000])
def test_each_key_produces_a_valid_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (-1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 1000:
        assert (
            np.abs(np.corrcoef([first, second, np.arange(size)]) - np.eye(3)).max()
            < 0.1
        )


@pytest.mark.parametrize(
    ("weights", "caps", "total", "targets"),
    [
        ([3, 1, 2], [10, 100, 100], 70, [10, 20, 40]),
        ([3, 1, 2], [10, 100, 30], 70, [10, 30, 30]),
        ([1, 0, 1], [5, 100, 0], 70, [5, 0, 0]),
        ([], [], 0, []),
    ],
)
def test_redistributes_allocation_above_cap(weights, caps, total, targets):
    assert allocate_capped_targets(weights, caps, total) == pytest.approx(targets)


def test_sources_meet_targets_without_exceeding_document_caps(mix):
    usage, _ = mix
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in ROWS)
    assert all(row.taken <= 2 * row.size for row in usage)
    targets = {row.source: row.target for row in usage}
    assert (targets["small"], targets["unwanted"], targets["big"]) == (
        600,
        0,
        targets[None],
    )
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)


def test_block_word_counts_match_reported_usage(mix):
    usage, blocks = mix
    word_counts = Counter()
    for block in blocks:
        assert sum(len(text.split()) for text in block.texts) == block.n_words
        for doc_id, text in zip(block.doc_ids, block.texts, strict=True):
            assert any(text in row[1] for row in ROWS if row[0] == doc_id)
            word_counts[doc_id] += len(text.split())
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )
    assert sum(block.n_words < RULES.block_words for block in blocks) <= 6
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )


def test_usage_excludes_words_dropped_during_packing(spark, monkeypatch):
    monkeypatch.setattr(
        mixing, "_spaced_words", lambda text: find_all_matches(text, "kept *")
    )
    mix_plan = plan_mix(
        create_docs_df(spark, [(1, "kept lost kept", "big")], "source string"), WEIGHTS
    )
    assert to_sorted_tuples(mix_plan.usage(), "size", "taken") == [(3, 2)]


def test_shards_are_bounded_and_follow_source_weights(mix):
    _, blocks = mix
    shard_sizes = Counter(block.shard for block in blocks)
    assert [block.slot for block in blocks] == [
        n for size in shard_sizes.values() for n in range(size)
    ]
    assert (
        max(shard_sizes.values())
        == np.median(list(shard_sizes.values()))
        == RULES.shard_blocks
    )
    share = np.mean([block.source == "big" for block in blocks])
    counts = [
        sum(b.source == "big" for b in blocks if b.shard == shard)
        for shard in range(25)
    ]
    assert np.std(counts) == pytest.approx(np.sqrt(40 * share * (1 - share)), rel=0.5)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    reordered_plan = plan_mix(
        create_docs_df(session, ROWS[::-1], "source string"), WEIGHTS, RULES
    )
    assert sorted(reordered_plan.blocks().collect()) == mix[1]


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    mix_plan = plan_mix(create_docs_df(spark, [], "source string"), WEIGHTS)
    assert mix_plan.usage().collect() == mix_plan.blocks().collect() == []
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(
            create_docs_df(spark, ROWS, "source string"),
            WEIGHTS,
            MixRules(max_sources=2),
        )


def test_sample_targets_match_reference_sql(spark, sample_dir):
    usage = source_mix_usage(spark, sample_dir).toArrow()
    actual = to_sorted_tuples(usage, "doc_id", "size", "source_size", "target")
    np.testing.assert_allclose(
        actual, to_sorted_tuples(get_expected_result(sample_dir, "source_mix_targets"))
    )
    by_source = usage.to_pandas().groupby("source")
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
