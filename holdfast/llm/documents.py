"""Shared helpers for the corpus operators: word tokenisation and the document join key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so a document is identified by its id and text hash together.
DOCUMENT_KEY = ("doc_id", "text_hash")


def null_to_empty(column: Column | str) -> Column:
    return coalesce(column, lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array if ``text`` is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(array(value), func)[0]


def document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(*document_key_columns(), null_to_empty("text").alias("text"))


def join_on_document_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must be unique on ``DOCUMENT_KEY``."""
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    join_condition = expr(
        "docs.doc_id <=> facts.doc_id AND xxhash64(docs.text) = facts.text_hash"
    )
    return (
        docs.drop(*result_columns)
        .alias("docs")
        .join(results.alias("facts"), join_condition, "left")
        .select("docs.*", *(f"facts.{name}" for name in result_columns))
    )
