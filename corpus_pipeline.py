"""From raw documents to a training mix, with the operators of ``holdfast.llm``.

Each stage takes the session, the documents that the stage before kept, and the data folder. Its
result is written as Parquet and read again, so a lost executor costs a part of one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from holdfast.llm.decontamination import mark_contaminated
from holdfast.llm.documents import WORD_PATTERN
from holdfast.llm.language_id import (
    calibrate_language_model,
    fit_language_model,
    filter_by_language,
)
from holdfast.llm.mixing import plan_standard_mix
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.tables import read_corpus_table
from holdfast.runtime import resolve_output_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A passage is long if it meets either threshold: over 50 words, or the bytes of 50 average words.
MIN_PASSAGE_WORDS = 51
MIN_PASSAGE_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the corpus's own labels.

    Texts that are null, empty or have no letters are dropped. A null or incorrect ``lang`` does not
    disqualify a document, but if the corpus has no labels at all, every document is dropped.
    Duplicate rows are kept or dropped together.
    """
    model = calibrate_language_model(docs, fit_language_model(docs))
    return filter_by_language(docs.select(*DOCUMENT_COLUMNS), model)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate cluster.

    Identical rows are deduplicated too. Texts with no words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of long repeated passages and update ``n_chars``.

    Documents left with no words after the removal are dropped. Documents with nothing to remove,
    including null and empty ones, pass through unchanged.
    """
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("kept_text"))
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        remove_repeats(docs, MIN_PASSAGE_BYTES, min_words=MIN_PASSAGE_WORDS)
        .where(is_unchanged | col("kept_text").rlike(WORD_PATTERN))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = mark_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the standard source mix as shards of blocks.

    A null source is treated as its own source, and texts with no words contribute nothing.
    """
    return plan_standard_mix(docs).blocks()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data directory ``sf_dir`` and return the mix.

    Each stage writes to ``out_dir/<stage name>``, which must not already exist. ``out_dir`` defaults
    to a new directory in shared storage. Columns outside the document schema are dropped, and an
    empty input table produces an empty mix.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
