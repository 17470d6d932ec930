"""Schemas and reader for the corpus tables, stored as ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])
