"""Decontamination tests using synthetic verbatim, reparameterised and merely similar questions."""

import itertools

import pytest

from holdfast.llm.decontamination import ContaminationRules, mark_contaminated
from holdfast.llm.jobs import benchmark_leaks
from holdfast.llm.tables import read_corpus_table
from holdfast.llm.templates import with_template
from holdfast.runtime import create_small_df
from tests.llm.corpus import (
    create_docs_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.costs import rows_read

QUESTION_TEMPLATE = (
    "{} buys {} {} of apples at the market and gives {} of them to {}. "
    "How many does {} have left after {} has eaten {}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", 12, "kg", 5, "Tom", "Ann", "Tom", 5)
SHORT_QUESTION = "Which river flows through the oldest town on the island?"
BOILERPLATE_PHRASE = "which of the following is the best answer to"
NUMERIC_QUESTION = "Sort 3 1 4 15 9 2 6 53 58 97 93 23 84 62"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, "Too short."),
    (5, None),
    (None, generate_text(7, 30)),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "other case and punctuation": (
        ORIGINAL_QUESTION.upper().replace(".", " ;\n"),
        [1],
        False,
    ),
    "new parameters": (
        QUESTION_TEMPLATE.format(
            "Zoé", "1,250.5", "pounds", "two", "Raj", "Zoé", "Raj", "two"
        ),
        [1],
        True,
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Zoe", 9, "kg", 2, "Raj", "Max", "Eva", 7),
        [],
        False,
    ),
    "two sets of parameters": (
        QUESTION_TEMPLATE.format("Li", 3, "g", 1, "Bo", "Li", "Bo", 1)
        + QUESTION_TEMPLATE.format("Bo", 8, "lb", 2, "Al", "Bo", "Al", 2),
        [1],
        True,
    ),
    "a word put in": (ORIGINAL_QUESTION.replace("of them", "of all them"), [1], False),
    "thirteen tokens": (" ".join(ORIGINAL_QUESTION.split()[:13]), [1], False),
    "twelve tokens": (" ".join(ORIGINAL_QUESTION.split()[:12]), [], False),
    "two items": (f"{SHORT_QUESTION} {NUMERIC_QUESTION}", [2, 3], False),
    "other numbers in a table": (
        "Sort 5 8 13 21 34 55 89 144 233 377 610 987 1597 2584",
        [],
        False,
    ),
    "an item below one window": ("Too short.", [4], False),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, "item_id long, text string")


def test_templates_have_typed_placeholders(spark):
    templated_df = with_template(
        create_docs_df(spark, [(1, "If Zoé pays $3.50 for TWO km, NASA wins.")])
    )
    assert not uses_python_udf(templated_df)
    expected = "if <name> pays <unit> <number> for <number> <unit> nasa wins"
    assert templated_df.first().template == expected.split()


@pytest.mark.parametrize("broadcast_windows", [1_000_000, 40])
def test_distinguishes_contamination_from_similar_text(spark, broadcast_windows):
    rows = [
        (n, f"{generate_text(n, 20)} {case[0]} {generate_text(-n, 20, 'de')}")
        for n, case in enumerate(CASES.values(), 100)
    ]
    rules = ContaminationRules(broadcast_windows=broadcast_windows)
    result = sorted(
        mark_contaminated(
            create_docs_df(spark, rows), benchmark(spark), rules
        ).collect()
    )
    actual = {
        name: (row.item_ids, row.reparameterised)
        for name, row in zip(CASES, result, strict=True)
    }
    assert actual == {name: case[1:] for name, case in CASES.items()}
    assert all(
        row.contaminated == bool(row.item_ids) == (row.item_share > 0) for row in result
    )


def test_item_share_depends_on_excerpt_length_not_boilerplate_position(spread_spark):
    words = (
        f"{generate_text(1, 10)} {BOILERPLATE_PHRASE} {generate_text(2, 10)}".split()
    )
    bounds = list(itertools.combinations(range(len(words) + 1), 2))
    rows = [(n, " ".join(words[start:stop])) for n, (start, stop) in enumerate(bounds)]
    items_df = benchmark(spread_spark, [(1, " ".join(words))])
    result = sorted(
        mark_contaminated(create_docs_df(spread_spark, rows), items_df).collect()
    )
    expected_shares = [
        (stop - start) / len(words) if stop - start >= 13 else 0
        for start, stop in bounds
    ]
    assert [row.item_share for row in result] == expected_shares


def test_shared_boilerplate_does_not_cause_join_explosion(spark):
    texts = [
        f"{generate_text(n, 8)} {BOILERPLATE_PHRASE} {generate_text(n, 8, 'de')}"
        for n in range(800)
    ]
    docs_df = create_docs_df(spark, enumerate(texts[:401]))
    items_df = benchmark(spark, enumerate(texts[400:]))
    with rows_read(spark) as metrics:
        leaks = mark_contaminated(docs_df, items_df).where("contaminated").collect()
    assert [(row.doc_id, row.item_ids, row.item_share) for row in leaks] == [
        (400, [0], 1)
    ]
    assert metrics.total + metrics.shuffled < 400 * 400


def test_matches_parameter_dense_and_short_items(spark):
    dense_template = "{} has ${}, {} ${} and {} ${}. How much do they have?"
    items = [
        dense_template.format("Ann", 5, "Tom", 7, "Raj", 9),
        "Who wrote the novel Moby Dick?",
    ]
    items += ["请问，哪条河最长？", "Paris", "?"]
    cases = {
        dense_template.format("Zoe", 8, "Max", 2, "Eva", 4): ([0], 1, True),
        dense_template.format("Zoe", 8, "Zoe", 8, "Zoe", 8): ([], 0, False),
        "Zoe has $8, Max $2 and Eva $4. How many are left?": ([], 0, False),
        f"{generate_text(1, 9)} {items[1]} {generate_text(2, 9)}": ([1], 1, False),
        "Who wrote the novel in London?": ([], 0, False),
        items[2]: ([2], 1, False),
    }
    marked_df = mark_contaminated(
        create_docs_df(spark, enumerate(cases)), benchmark(spark, enumerate(items))
    )
    actual = {
        r.text: (r.item_ids, r.item_share, r.reparameterised)
        for r in marked_df.collect()
    }
    assert actual == cases


def test_single_ngram_does_not_match_repetitive_item(spark):
    docs_df = create_docs_df(spark, [(1, "la " * 8), (2, "la " * 13)])
    result = sorted(
        mark_contaminated(docs_df, benchmark(spark, [(1, "la " * 30)])).collect()
    )
    assert [row.contaminated for row in result] == [False, True]


def test_handles_nulls_duplicates_long_text_and_column_conflicts(spread_spark):
    long_text = f"{generate_text(1, 100_000)} {'1.' * 20_000} {SHORT_QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, "clean"),
        (None, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (4, generate_text(7, 30)),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spread_spark, rows),
        "contaminated",
        "item_id",
        "key",
        "text_hash",
    )
    result = mark_contaminated(docs_df, benchmark(spread_spark)).collect()
    assert len(result) == len(rows) and all(
        row.item_id == row.key == "mine" for row in result
    )
    actual = [(row.doc_id, row.item_ids) for row in result if row.contaminated]
    assert sorted(actual, key=str) == [(3, [2]), (4, []), (None, [2]), (None, [2])]


def test_handles_empty_tables(spark):
    assert (
        mark_contaminated(create_docs_df(spark, []), benchmark(spark)).collect() == []
    )
    result_df = mark_contaminated(
        create_docs_df(spark, [(1, SHORT_QUESTION)]), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, SHORT_QUESTION, [], 0, False, False)]


def test_sample_results_agree_with_brute_force_ngram_search(spark, sample_dir):
    docs, items = (
        read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )

    def get_ngrams(text: str, n: int) -> set[tuple]:
        words = [word.strip(".,") for word in text.lower().split()]
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*(get_ngrams(item.text, n) for item in items))
        return {
            doc.doc_id for doc in docs if get_ngrams(doc.text, n) & benchmark_ngrams
        }

    contaminated_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= contaminated_ids
        <= find_overlapping_doc_ids(7)
    )
