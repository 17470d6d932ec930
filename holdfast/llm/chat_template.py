"""Chat template: render conversations as turn-delimited text with a loss mask, and parse them back.

A turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Every ``<|``
inside a role or text is escaped, so a message cannot inject these delimiters or any other control
token of that form.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from holdfast.llm.documents import bind_once, find_all_matches, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CHUNK_CHARS = 512


def format_conversations(
    paths_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One row per ``tree_id`` and ``branch`` of :func:`holdfast.llm.reply_trees.best_paths`.

    It has the ``formatted`` text, ``n_turns`` and the ``loss_spans``: the ``start`` (from 0) and
    ``length`` in code points of each text by one of the ``trained_roles``. A null role or text is
    written as an empty one. Nothing is cut, however long.
    """
    group_cols = ["tree_id", "branch", "branch_score"]
    rendered_df = paths_df.select(
        *group_cols,
        "turn",
        col("role").isin(*trained_roles).alias("trained"),
        concat(lit(TURN_START), _escape_role(null_to_empty("role")), lit("\n")).alias(
            "header"
        ),
        escape(null_to_empty("text")).alias("body"),
    ).withColumn("whole", concat("header", "body", lit(TURN_END)))
    turn_end_offset = F.sum(length("whole")).over(
        Window.partitionBy(*group_cols).orderBy("turn")
    )
    body_offset = (turn_end_offset - len(TURN_END) - length("body")).cast("int")
    span = struct("start", length("body").alias("length"))
    sorted_turns = sort_array(collect_list(struct("turn", "whole")))
    return (
        rendered_df.withColumn("start", body_offset)
        .groupBy(*group_cols)
        .agg(
            array_join(sorted_turns["whole"], "").alias("formatted"),
            count("*").alias("n_turns"),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        body = substring(
            turn, header_end + 1, length(turn) - header_end - len(TURN_END)
        )
        role = _unescape_role(substring_index(turn, "\n", 1))
        return struct(role.alias("role"), unescape(body).alias("text"))

    turns = F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0)
    return transform(turns, parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Extract the original text covered by each span of the loss mask.

    Indexing by code point scans the string from the start. The text is therefore split into
    fixed-size chunks first, so each span scans only its own chunks regardless of conversation length.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        bounds = span.start, span.start + span["length"]
        chunk_indices = sequence(
            *(floor(bound / _CHUNK_CHARS).cast("int") for bound in bounds)
        )
        chunk_text = array_join(
            transform(chunk_indices, lambda index: get(chunks, index)), ""
        )
        return unescape(
            substring(chunk_text, span.start % _CHUNK_CHARS + 1, span["length"])
        )

    return bind_once(
        find_all_matches(formatted, f"(?s).{{1,{_CHUNK_CHARS}}}"),
        lambda chunks: transform(loss_spans, lambda span: extract_span(chunks, span)),
    )


def escape(text: Column) -> Column:
    r"""Escape control tokens by adding one backslash to ``<|``, ``<\|``, ``<\\|`` and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Escape a role, also percent-encoding ``%`` and newlines so it stays on a single line."""
    return replace(replace(escape(role), lit("%"), lit("%25")), lit("\n"), lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%")))
