"""Exact substring deduplication: find and remove every long byte string that repeats in a corpus.

A *window* is a substring of ``min_length`` bytes. Duplicate windows are detected with the matching
statistics of a run-length index. The corpus is too large to index in one task, so each pass first
co-locates identical windows in small shards:

1. Each window has an *anchor* (minimizer), its substring with the smallest hash. Identical windows
   share an anchor, so only text around repeated anchors can be a duplicate; the rest is dropped.
2. Each anchor is assigned a bucket (the ``home`` column) based on one of its locations. Adjacent
   anchors in a duplicated passage get the same bucket, so the passage is shuffled as one
   contiguous *piece* to the same shard as its duplicates.
3. Each shard indexes its pieces and marks the windows that match elsewhere.

An oversized bucket is split across several shards. Each of those forwards one occurrence of every
distinct window to the next pass, which uses longer anchors. Once the anchor is the whole window, a
bucket holds only identical windows and shrinks to one per shard, which guarantees termination.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm import anchors
from holdfast.llm.arrays import (
    byte_lengths,
    value_change_mask,
    lengths_to_offsets,
    pack_binary,
    iter_batch_slices,
    concat_ranges,
    splitmix64,
    find_true_runs,
    unpack_binary,
)
from holdfast.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    bind_once,
    null_to_empty,
)
from holdfast.llm.run_length_index import RunLengthIndex
from holdfast.llm.scratch import get_shuffle_partitions, materialise
from holdfast.operators.skew import lookup_join

# Sizes in windows. Texts are split into chunks, one per row, to spread long texts across tasks.
_WINDOWS_PER_BUCKET = 1 << 11
_WINDOWS_PER_PIECE = 1 << 13
_WINDOWS_PER_CHUNK = 1 << 16

# A bucket larger than this fraction of a shard gets dedicated shards.
_LARGE_BUCKET_FRACTION = 0.25

_HASH_BATCH_BYTES = 1 << 16
_SPLIT_BYTES = 1 << 20
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CHUNK_KEY = ["place", "text_hash"]


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 1 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows for each ``DOCUMENT_KEY`` that has any.

    Spans are maximal, sorted, and given as UTF-8 byte offsets ``start`` and ``stop``.
    ``shard_bytes`` is the average amount of text per index and does not affect the result; a task
    needs about 60 times that much memory. If ``min_words`` is set, a word n-gram of that length
    also counts as a window, even if it is shorter than ``min_length`` bytes.
    """
    if not 1 <= min_length <= min(shard_bytes, anchors.MAX_BYTES) // 4:
        raise ValueError(
            "min_length must be positive, and at most a quarter of a shard and 1 MiB"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    chunks = _split_into_chunks(select_keyed_texts(docs), min_length)
    span_dfs = (
        [_repeated_word_runs(select_keyed_texts(docs), min_words, min_length)]
        if min_words
        else []
    )
    for anchor_length in _anchor_lengths(min_length):
        chunks = chunks.withColumn("place", xxhash64("doc_id", "start", "stop"))
        segments = materialise(
            _build_anchor_segments(chunks, min_length, anchor_length)
        )
        pieces = materialise(
            _coalesce_repeated_segments(segments, own_homes=anchor_length == min_length)
        )
        shards = _extract_piece_bytes(
            chunks, _assign_shards(pieces, min_length, shard_bytes)
        )
        pass_result = materialise(_match(shards, min_length))
        span_dfs.append(pass_result.where("bytes IS NULL").drop("bytes"))
        chunks = pass_result.where("bytes IS NOT NULL")
        if chunks.isEmpty():
            return _merge_spans(reduce(DataFrame.unionByName, span_dfs))


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    shard_bytes: int = 1 << 20,
    min_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences of every duplicate window and add the remaining text as new columns.

    Adds ``spans`` (see :func:`find_repeated_spans`), ``n_bytes``, ``n_removed``, the remaining
    ``kept_bytes``, and ``kept_text``, which also drops partial characters at span boundaries.

    Duplicates are detected on the original input. Matching windows may overlap or be in the same
    document, but a window never crosses documents. A null text is treated as empty, though its
    ``kept_text`` stays null. Each row is a separate document regardless of its id, so identical
    rows count as duplicates of each other.
    """
    return _with_remaining_text(
        docs, find_repeated_spans(docs, min_length, shard_bytes, min_words)
    )


def flag_repeats(
    docs: DataFrame, min_length: int = 400, min_words: int = 51
) -> DataFrame:
    """Add the columns of :func:`remove_repeats` and a ``has_repeated_passage`` flag.

    The flag is true if any bytes were removed, or if an n-gram of ``min_words`` words also occurs
    elsewhere. Such n-grams are often shorter than ``min_length`` bytes, in which case they are
    flagged but not removed.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    removed_spans = materialise(find_repeated_spans(docs, min_length))
    candidates = _find_candidate_passages(
        select_keyed_texts(docs), removed_spans, min_words, min_length
    )
    repeated_ngrams = _repeated_word_runs(candidates, min_words, min_length)
    flag_col = "has_repeated_passage"
    flagged = materialise(
        repeated_ngrams.select(*DOCUMENT_KEY, lit(True).alias(flag_col)).distinct()
    )
    return join_on_document_key(
        _with_remaining_text(docs, removed_spans), flagged.hint("merge")
    ).withColumn(flag_col, isnotnull(flag_col) | (col("n_removed") > 0))


def _with_remaining_text(docs: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Join ``removed_spans`` to the documents and add the text that remains outside them."""
    spans = col("spans")
    gaps = bind_once(
        null_to_empty("text").cast("binary"), lambda data: _extract_gaps(data, spans)
    )
    valid_utf8_gaps = transform(
        gaps, lambda gap: btrim(make_valid_utf8(gap), lit(_REPLACEMENT_CHAR))
    )
    n_removed = aggregate(spans, lit(0), lambda acc, span: acc + span.stop - span.start)
    # The spans table grows with the corpus, so force a sort-merge join rather than a broadcast.
    return (
        join_on_document_key(docs, removed_spans.hint("merge"))
        .withColumn("spans", coalesce(spans, array()))
        .withColumns(
            {
                "n_bytes": octet_length(null_to_empty("text")).cast("long"),
                "n_removed": n_removed.cast("long"),
                "kept_bytes": array_join(gaps, "").cast("binary"),
                "kept_text": when(F.size(spans) == 0, col("text")).otherwise(
                    array_join(valid_utf8_gaps, "")
                ),
            }
        )
    )


def _find_candidate_passages(
    texts: DataFrame, flagged_docs: DataFrame, n_words: int, min_length: int
) -> DataFrame:
    """Return disjoint passages containing every short word n-gram that could flag a document.

    Documents in ``flagged_docs`` are already flagged and matter only as sources of duplicates, so
    a candidate's anchor must repeat and occur in at least one unflagged document.
    """
    join_condition = expr(
        "found.doc_id <=> settled.doc_id AND found.text_hash = settled.text_hash"
    )
    segments = materialise(
        _build_word_segments(texts, n_words, min_length)
        .alias("found")
        .join(flagged_docs.hint("merge").alias("settled"), join_condition, "left")
        .select("found.*", isnull("settled.text_hash").alias("undecided"))
    )
    repeated_anchors = materialise(
        segments.groupBy("anchor")
        .agg(count("*").alias("n"), bool_or("undecided").alias("undecided"))
        .where("n > 1 AND undecided")
        .select("anchor")
    )
    segments = segments.withColumn("lot", xxhash64(*DOCUMENT_KEY, "start"))
    spans = materialise(
        _merge_spans(lookup_join(segments, repeated_anchors, "anchor", "lot"))
    )

    def extract_passages(data: Column) -> Column:
        return transform(
            "spans",
            lambda span: substring(data, span.start + 1, span.stop - span.start),
        )

    # Repartition explicitly: duplicates compress so well that AQE would over-coalesce partitions.
    return (
        join_on_document_key(texts, spans.hint("merge"))
        .select(
            *DOCUMENT_KEY,
            explode(bind_once(col("text").cast("binary"), extract_passages)).alias(
                "text"
            ),
        )
        .withColumn("text", col("text").cast("string"))
        .repartition(get_shuffle_partitions(texts), *DOCUMENT_KEY)
    )


def _build_word_segments(texts: DataFrame, n_words: int, min_length: int) -> DataFrame:
    """Return the byte ranges of consecutive short ``n_words``-grams that share an ``anchor``.

    Each word is hashed to one byte, so n-grams can use the same anchor selection as byte windows.
    """
    words_per_anchor = -(-n_words // 3)
    n_candidates = n_words - words_per_anchor + 1

    def segment_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data = unpack_binary(batch["text"], np.uint8)
        offsets = lengths_to_offsets(byte_lengths(batch["text"]))
        data = np.insert(data, offsets[1:], 0x20)
        offsets = offsets + np.arange(len(offsets))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, stops = find_true_runs(in_word)
        stops = stops[n_words - 1 :]
        ngram_idx = np.flatnonzero(stops - starts[: len(stops)] < min_length)
        row = np.searchsorted(offsets, starts[ngram_idx], "right") - 1
        in_bounds = stops[ngram_idx] < offsets[row + 1]
        ngram_idx, row = ngram_idx[in_bounds], row[in_bounds]
        if not len(ngram_idx):
            return

        byte_codes = splitmix64(np.arange(256)).astype(np.uint8)
        word_hashes = np.add.reduceat(
            byte_codes[data] * in_word, starts, dtype=np.uint8
        )
        hashes = anchors.hash_substrings(word_hashes, words_per_anchor)
        blocks = [
            pos
            + anchors.find_anchor_positions(
                hashes[pos : pos + _HASH_BATCH_BYTES + n_candidates - 1], n_candidates
            )
            for pos in range(0, len(stops), _HASH_BATCH_BYTES)
        ]
        anchor_positions = np.concatenate(blocks)[ngram_idx]
        first = np.flatnonzero(value_change_mask(anchor_positions))
        last, row = np.append(first[1:], len(ngram_idx)) - 1, row[first]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                "start": (starts[ngram_idx[first]] - offsets[row]).astype(np.int32),
                "stop": (stops[ngram_idx[last]] - offsets[row]).astype(np.int32),
                "anchor": hashes[anchor_positions[first]].view(np.int64),
            }
        )

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the output: large writes while a lot of input is pending can deadlock the worker.
        results = []
        for batch in batches:
            for row_slice in iter_batch_slices(
                byte_lengths(batch["text"]), _SPLIT_BYTES
            ):
                results.extend(segment_batch(batch[row_slice]))
        yield from results

    schema = "doc_id long, text_hash long, start int, stop int, anchor long"
    return texts.where(octet_length("text") >= 2 * n_words - 1).mapInArrow(
        find_segments, schema
    )


def _repeated_word_runs(texts: DataFrame, n_words: int, min_length: int) -> DataFrame:
    """Find repeated ``n_words``-grams under ``min_length`` bytes. The main passes find longer ones.

    Few n-grams are that short, so each one is emitted as a row with its hash.
    """

    def hash_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = unpack_binary(batch["text"], np.uint8), lengths_to_offsets(
            byte_lengths(batch["text"])
        )
        # Append a space to each text so its last word does not merge with the next text's first.
        data, offsets = np.insert(data, offsets[1:], 0x20), offsets + np.arange(
            len(offsets)
        )
        starts, stops = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        stops = stops[n_words - 1 :]
        ngram_idx = np.flatnonzero(stops - starts[: len(stops)] < min_length)
        row = np.searchsorted(offsets, starts[ngram_idx], "right") - 1
        in_bounds = stops[ngram_idx] < offsets[row + 1]
        row, start, stop = (
            row[in_bounds],
            starts[ngram_idx[in_bounds]],
            stops[ngram_idx[in_bounds]],
        )
        hashes = (
            xxhash.xxh3_64_intdigest(data[a:b])
            for a, b in zip(start, stop, strict=True)
        )
        return pa.record_batch(
            {
                **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                "start": (start - offsets[row]).astype(np.int32),
                "stop": (stop - offsets[row]).astype(np.int32),
                "run": np.fromiter(hashes, np.uint64).view(np.int64),
            }
        )

    def find_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read all input first: large writes while a lot of input is pending can deadlock the worker.
        for batch in list(batches):
            for row_slice in iter_batch_slices(
                byte_lengths(batch["text"]), _SPLIT_BYTES
            ):
                yield hash_ngrams(batch[row_slice])

    schema = "doc_id long, text_hash long, start int, stop int, run long"
    eligible_texts = texts.where(octet_length("text") >= 2 * n_words - 1)
    ngrams = materialise(eligible_texts.mapInArrow(find_ngrams, schema))
    repeated_hashes = materialise(
        ngrams.groupBy("run").count().where("count > 1").select("run")
    )
    ngrams = ngrams.withColumn("lot", xxhash64(*DOCUMENT_KEY, "start"))
    return lookup_join(ngrams, repeated_hashes, "run", "lot").select(
        *DOCUMENT_KEY, "start", "stop"
    )


def _anchor_lengths(min_length: int) -> Iterator[int]:
    initial_lengths = {min_length // 4, min_length * 3 // 4, min_length * 15 // 16} - {
        0
    }
    return itertools.chain(sorted(initial_lengths), itertools.repeat(min_length))


def _split_into_chunks(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is in exactly one chunk."""
    last_window_start = octet_length("text") - min_length
    start = col("start")
    content = substring("whole", start + 1, _WINDOWS_PER_CHUNK + min_length - 1)
    return (
        texts.where(last_window_start >= 0)
        .withColumn("whole", col("text").cast("binary"))
        .withColumn(
            "start",
            explode(sequence(lit(0), last_window_start, lit(_WINDOWS_PER_CHUNK))),
        )
        .withColumn("bytes", content)
        .select(
            *DOCUMENT_KEY, "start", (start + length("bytes")).alias("stop"), "bytes"
        )
    )


def _build_anchor_segments(
    chunks: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Group consecutive windows that share an ``anchor`` into ``[first, end)`` segments.

    Periodic text selects the same anchor at several positions; ``occurrences`` counts them.
    """

    def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = byte_lengths(batch["bytes"])
        offsets = lengths_to_offsets(lengths)
        n_windows = lengths - min_length + 1
        hashes = anchors.hash_substrings(
            unpack_binary(batch["bytes"], np.uint8), anchor_length
        )
        anchor_positions = anchors.find_anchor_positions(
            hashes, min_length - anchor_length + 1
        )

        anchor_changed = value_change_mask(anchor_positions)
        anchor_changed[offsets[:-1]] = True
        window_idx = np.flatnonzero(anchor_changed)
        row = np.searchsorted(offsets, window_idx, "right") - 1
        in_bounds = window_idx - offsets[row] < n_windows[row]
        window_idx, row = window_idx[in_bounds], row[in_bounds]
        first = window_idx - offsets[row]
        anchor = hashes[anchor_positions[window_idx]]

        segment_starts = np.flatnonzero(
            value_change_mask(row)
            | value_change_mask(anchor)
            | value_change_mask(first // _WINDOWS_PER_BUCKET)
        )
        row, first = row[segment_starts], first[segment_starts]
        is_last = np.append(value_change_mask(row)[1:], True)
        return pa.record_batch(
            {
                **{name: batch[name].take(row) for name in _CHUNK_KEY},
                "first": first.astype(np.int32),
                "end": np.where(is_last, n_windows[row], np.roll(first, -1)).astype(
                    np.int32
                ),
                "anchor": anchor[segment_starts].view(np.int64),
                "occurrences": np.diff(segment_starts, append=len(window_idx)),
            }
        )

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the output: large writes while a lot of input is pending can deadlock the worker.
        results = []
        for batch in batches:
            row_slices = iter_batch_slices(
                byte_lengths(batch["bytes"]), _HASH_BATCH_BYTES
            )
            results.append(
                pa.concat_batches(
                    [segment_batch(batch[row_slice]) for row_slice in row_slices]
                )
            )
        yield from results

    schema = (
        "place long, text_hash long, first int, end int, anchor long, occurrences long"
    )
    return chunks.select(*_CHUNK_KEY, "bytes").mapInArrow(find_segments, schema)


def _coalesce_repeated_segments(segments: DataFrame, own_homes: bool) -> DataFrame:
    """Keep segments whose anchor repeats, and merge adjacent ones in the same bucket (``home``)."""
    # The chunk hash is in the high bits, so all anchors of a passage take their minimum location
    # from the same chunk.
    block = expr(f"first div {_WINDOWS_PER_BUCKET}")
    location = shiftleft(xxhash64(*_CHUNK_KEY), 8).bitwiseOR(block)
    anchor_buckets = materialise(
        segments.groupBy("anchor")
        .agg(
            F.min("anchor" if own_homes else location).alias("home"),
            F.sum("occurrences").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    window_spec = Window.partitionBy(*_CHUNK_KEY).orderBy("first")
    merge_key = struct("home", expr(f"first div {_WINDOWS_PER_PIECE}"))
    extends_previous = (lag(merge_key).over(window_spec) == merge_key) & (
        lag("end").over(window_spec) >= col("first")
    )
    return (
        lookup_join(segments, anchor_buckets, "anchor", spread_by="place")
        .withColumn("opens", when(extends_previous, None).otherwise(col("first")))
        .withColumn("piece", F.max("opens").over(window_spec))
        .groupBy(*_CHUNK_KEY, "home", col("piece").alias("first"))
        .agg(F.max("end").alias("end"))
    )


def _assign_shards(pieces: DataFrame, min_length: int, shard_bytes: int) -> DataFrame:
    """Assign each piece a ``shard``, and set ``split`` if its bucket spans several shards."""
    pieces = pieces.withColumns(
        {
            "size": col("end") - col("first") + min_length - 1,
            "lot": xxhash64(*_CHUNK_KEY, "first"),
        }
    )
    n_shards = (pieces.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    large_buckets = materialise(
        pieces.groupBy("home")
        .agg((F.sum("size") / shard_bytes).alias("fill"))
        .where(col("fill") > _LARGE_BUCKET_FRACTION)
        .select("home", ceil("fill").alias("parts"))
    )
    # If large buckets were hashed into the shared shards, several full parts could collide in one.
    dedicated_shard = xxhash64("home", pmod("lot", "parts"))
    shared_shard = pmod(xxhash64("home"), lit(n_shards))
    return lookup_join(
        pieces, large_buckets, "home", spread_by="lot", how="left"
    ).select(
        *_CHUNK_KEY,
        "first",
        "size",
        when(isnull("parts"), shared_shard).otherwise(dedicated_shard).alias("shard"),
        (col("parts") > 1).eqNullSafe(True).alias("split"),
    )


def _extract_piece_bytes(chunks: DataFrame, dealt: DataFrame) -> DataFrame:
    """Join the shard-assigned pieces in ``dealt`` to their chunks and extract their bytes."""
    # Identical rows always land in the same shard, and two are enough to detect the duplicate.
    copy_number = row_number().over(Window.partitionBy(*_CHUNK_KEY).orderBy("start"))
    return (
        chunks.withColumn("copy", copy_number)
        .where("copy <= 2")
        .join(dealt.hint("merge"), _CHUNK_KEY)
        .select(
            "shard",
            "split",
            *DOCUMENT_KEY,
            (col("start") + col("first")).alias("start"),
            substring("bytes", col("first") + 1, col("size")).alias("bytes"),
        )
    )


def _match(shards: DataFrame, min_length: int) -> DataFrame:
    """Return each shard's repeated spans (with null ``bytes``) and its chunks for the next pass."""

    def match_shard(pieces: pa.Table) -> pa.Table:
        data = unpack_binary(pieces["bytes"], np.uint8)
        lengths = byte_lengths(pieces["bytes"])
        index = RunLengthIndex(data, lengths, horizon=min_length)
        lcp_prev, lcp_next = index.matching_statistics()

        def mask_to_spans(window_mask: np.ndarray, with_bytes: bool) -> pa.Table:
            first, end = find_true_runs(window_mask)
            piece_idx = np.searchsorted(index.starts, first, "right") - 1
            start = (
                pieces["start"].to_numpy()[piece_idx] + first - index.starts[piece_idx]
            )
            size = end - first + min_length - 1
            content = (
                pack_binary(data[concat_ranges(first - piece_idx, size)], size)
                if with_bytes
                else None
            )
            return pa.table(
                {
                    **{name: pieces[name].take(piece_idx) for name in DOCUMENT_KEY},
                    "start": start.astype(np.int32),
                    "stop": (start + size).astype(np.int32),
                    "bytes": (
                        content if with_bytes else pa.nulls(len(piece_idx), pa.binary())
                    ),
                }
            )

        is_split = pieces["split"].to_numpy()
        in_split_bucket = np.zeros(index.size, bool)
        in_split_bucket[
            concat_ranges(index.starts[is_split], lengths[is_split] - min_length + 1)
        ] = True
        repeated_spans = mask_to_spans(
            np.maximum(lcp_prev, lcp_next) == min_length, with_bytes=False
        )
        # Among identical windows, only the first in suffix order does not match its predecessor.
        next_chunks = mask_to_spans(
            in_split_bucket & (lcp_prev < min_length), with_bytes=True
        )
        return pa.concat_tables([repeated_spans, next_chunks])

    schema = "doc_id long, text_hash long, start int, stop int, bytes binary"
    # Repartition explicitly: duplicates compress so well that AQE would over-coalesce partitions.
    repartitioned = shards.repartition(get_shuffle_partitions(shards), "shard")
    return repartitioned.groupBy("shard").applyInArrow(match_shard, schema)


def _merge_spans(raw_spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        raw_spans.withColumn(
            "opens", when(col("start") <= prev_max_stop, None).otherwise(col("start"))
        )
        .withColumn("span", F.max("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, col("span").alias("start"))
        .agg(F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _extract_gaps(data: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as an array of strings, which may be invalid UTF-8."""
    return zip_with(
        concat(array(lit(0)), spans["stop"]),
        concat(spans["start"], array(length(data))),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
