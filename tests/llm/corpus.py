"""Helpers for building small test corpora and inspecting query plans. All text is synthetic."""

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df

SYLLABLES = {
    "en": "th ing er an wh ou ed ly".split(),
    "de": "sch ung ei ü ß keit pf tz".split(),
    "ru": "ка но ст ре ль чи мы жу".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random words of two to five syllables, so word n-grams do not repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    return create_small_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with names an operator uses."""
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", _explain_plan(df)))


def count_text_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\btext#", _explain_plan(df)))


def _explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
