"""Test that each pipeline stage's filtering is reflected in the downstream tables."""

import random
import string

import corpus_pipeline
from holdfast.llm.tables import SCHEMAS, read_corpus_table
from holdfast.runtime import create_small_df
from tests.llm.corpus import replace_words, generate_text, with_conflicting_columns


def write_data_folder(spark, folder, **tables) -> str:
    for name, rows in tables.items():
        df = with_conflicting_columns(
            create_small_df(spark, rows, SCHEMAS[name]), "score", "spans", "size"
        )
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_content(spark, tmp_path, out_dir):
    passage = generate_text(50, 80)
    benchmark_text = generate_text(51, 20)
    rows = [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, "1234 5678", "en", "a"),
        (4, generate_text(4, 200), "en", "a"),
        (4, generate_text(4, 200), "en", "a"),
        (5, replace_words(generate_text(4, 200), 100), "en", "b"),
        (6, f"{generate_text(6, 60)}|{passage}", None, "b"),
        (7, passage, "en", "b"),
        (8, f"{generate_text(8, 60)} {benchmark_text}", "en", None),
        (None, generate_text(9, 30_000, "de"), "de", None),
    ]
    documents = [(*row, None) for row in rows]
    folder = write_data_folder(
        spark, tmp_path, documents=documents, benchmark=[(1, benchmark_text)]
    )
    mix = corpus_pipeline.run(spark, folder, out_dir).collect()

    tables = [
        spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.schema == create_small_df(spark, [], SCHEMAS["documents"]).schema
        for table in tables
    )
    doc_ids_by_stage = [
        sorted(row.doc_id or 0 for row in table.collect()) for table in tables
    ]
    assert doc_ids_by_stage == [
        [0, 4, 4, 5, 6, 7, 8],
        [0, 4, 6, 7, 8],
        [0, 4, 6, 8],
        [0, 4, 6],
    ]
    trimmed_doc = tables[-1].where("doc_id = 6").first()
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        f"{generate_text(6, 60)}|",
        len(generate_text(6, 60)) + 1,
    )
    assert {doc_id for block in mix for doc_id in block.doc_ids} == {None, 4, 6}
    assert sum(block.n_words for block in mix) == 1.5 * 30_260


def test_removes_repeated_passage_of_over_fifty_short_words(spark):
    over_limit = " ".join(map(str, range(51)))
    at_limit = " ".join(map(str, range(100, 150)))
    texts = [
        f"é {over_limit} b",
        f"{over_limit}\nd",
        f"e {at_limit} f",
        f"g {at_limit} h",
    ]
    rows = [(n, text, "en", "a", len(text)) for n, text in enumerate(texts)]
    docs = create_small_df(spark, rows, SCHEMAS["documents"])
    result = sorted(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert [row.text for row in result] == ["é  b", "\nd", *texts[2:]]


def test_empty_input_produces_empty_mix(spark, tmp_path):
    folder = write_data_folder(spark, tmp_path, documents=[], benchmark=[])
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_language_filter_drops_unknown_languages_and_noise_but_keeps_short_texts(
    spark, sample_dir
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rng = random.Random(0)
    # The Italian, Dutch and random-letter texts are synthetic test data.
    unknown_texts = [
        "Il treno per la città parte ogni mattina alle sette e arriva sempre con qualche ritardo.",
        "De trein naar de stad vertrekt elke ochtend om zeven uur en komt altijd wat te laat aan.",
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(1000)
        ),
    ]
    long_docs = docs.where("n_chars > 1000").orderBy("doc_id").take(20)
    short_texts = [" ".join(row.text.split()[:12]) for row in long_docs]
    rows = [(None, text, None, "added", None) for text in unknown_texts + short_texts]
    combined_docs = docs.unionByName(create_small_df(spark, rows, SCHEMAS["documents"]))
    result = corpus_pipeline.keep_known_languages(
        spark, combined_docs, sample_dir
    ).collect()
    assert sorted(row.text for row in result if row.source == "added") == sorted(
        short_texts
    )
    assert len(result) - len(short_texts) >= 0.995 * docs.count()
