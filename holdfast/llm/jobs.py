"""Job entry points that run the corpus operators on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from holdfast.llm.decontamination import mark_contaminated
from holdfast.llm.host_quality import evaluate_quality
from holdfast.llm.language_id import fit_language_model, identify_languages
from holdfast.llm.mixing import plan_standard_mix
from holdfast.llm.near_duplicates import mark_near_duplicates
from holdfast.llm.repeats import flag_repeats
from holdfast.llm.tables import read_corpus_table
from holdfast.llm.toxicity import fit_severity_model_from_flags, score_severity
from holdfast.llm.warc import find_archives, normalise_archives
from holdfast.runtime import resolve_output_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    ``has_repeated_passage`` also flags repeats of over 50 words that are shorter than 400 bytes.
    """
    return flag_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "has_repeated_passage",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or re-parameterised."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "item_share", "reparameterised"
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses per document, with its source's target."""
    return plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality, using ``source`` as the host since there is no URL."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "failed_rules"),
        *("host", "host_failure_rate", "host_blocked"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxicity flags and score each document's expected severity, 0 (clean) to 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_severity_model_from_flags(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return score_severity(docs, model).select(
        "doc_id", "toxic", "expected_severity", "toxic_probability", "grade"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging all but one per cluster as duplicates."""
    return mark_near_duplicates(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "is_duplicate"
    )


def seekable_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite each ``.warc.gz`` in ``data_dir`` with one gzip member per record and an index."""
    archive_dir = f"{resolve_output_dir(spark, out_dir)}/archives"
    return normalise_archives(find_archives(spark, data_dir), archive_dir)
