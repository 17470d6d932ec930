"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

A corpus has about as many distinct shingles as words, too many to store one per row. Documents are
therefore processed in *blocks* of a few megabytes, and shuffled as packed arrays:

1. Each block hash-partitions its distinct shingles and sends each with its local document count.
   A block sends a shingle only once, however frequent it is.
2. Each partition (``part``) sums the counts and replies to every block, preserving request order.
3. Each block aligns the replies with its *postings*, the inverted index from shingle to documents.

Most shingles occur in only one document and cannot contribute to any intersection. A vector stores
only their total weight, ``private_weight``, which keeps weighted Jaccard similarities exact.

Exact duplicates are collapsed into one document with one vector. Its shingles count once toward
document frequency, but are treated as shared.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import (
    byte_lengths,
    combine_hashes,
    value_change_mask,
    lengths_to_offsets,
    pack_binary,
    iter_batch_slices,
    concat_ranges,
    splitmix64,
    unpack_binary,
)
from holdfast.llm.documents import DOCUMENT_KEY, select_keyed_texts
from holdfast.llm.scratch import get_shuffle_partitions, materialise

# Target bytes of text per block and per partition.
_BLOCK_BYTES = 4 << 20
_PARTITION_BYTES = 16 << 20

# Number of bits reserved for a document's row index within its block.
_ROW_INDEX_BITS = 16

# Bit set on a shingle's count in a request when one of its documents has exact duplicates.
_DUPLICATE_FLAG = 1 << 15

# Bounds the IDF range so that changing one word in a hundred leaves a similarity of at least 0.82,
# however common the remaining shingles are.
_MAX_IDF_RATIO = 3

# A partition holds a few million shingles at any corpus size, so 48 bits suffice to identify them.
_FINGERPRINT_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])

# A request holds a block's ``fingerprints`` and ``counts``. Its reply holds the ``is_shared`` mask
# and the shared shingles' fingerprints and corpus-wide counts. ``postings`` is a separate message.
_MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "block": pa.int64(),
        "fingerprints": pa.binary(),
        "counts": pa.binary(),
        "is_shared": pa.binary(),
        "postings": pa.binary(),
    }
)

_VECTOR_SCHEMA = """
    row_id long, doc_id long, text_hash long, copies long, private_weight double,
    shared_weight double, shingles binary, weights binary
"""


class _Postings(NamedTuple):
    """A block's documents and inverted index.

    ``owners`` (document row indices) and ``occurrences`` (term frequencies) are grouped by shingle.
    """

    doc_id: pa.Array
    text_hash: pa.Array
    copies: pa.Array
    owners_per_shingle: pa.Array
    owners: pa.Array
    occurrences: pa.Array

    def to_bytes(self) -> bytes:
        row = pa.table(
            [pa.ListArray.from_arrays([0, len(arr)], arr) for arr in self], self._fields
        )
        sink = io.BytesIO()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
            stream.write(row)
        return sink.getvalue()

    @classmethod
    def from_bytes(cls, packed: bytes) -> "_Postings":
        return cls(
            *(
                column[0].values
                for column in pa.ipc.open_stream(packed).read_all().columns
            )
        )


def build_shingle_vectors(
    docs: DataFrame, shingle_words: int, min_shared: float
) -> DataFrame:
    """Build vectors for texts that share at least ``min_shared`` of their weight with other rows.

    A shingle's weight is ``(1 + ln tf) * (1 + ln((N + k) / (df + k)))`` for N distinct texts. The
    smoothing term ``k`` is the square root of N instead of the usual 1, and the IDF is floored at a
    third of a unique shingle's IDF. Otherwise a text's near-duplicates would increasingly lower its
    weights as the corpus grows, making the most duplicated texts the hardest to match.

    ``shingles`` holds the sorted ``uint64`` fingerprints of the shared shingles and ``weights``
    their ``float32`` weights. ``row_id`` is unique, and ``doc_id`` is the minimum id among the
    text's exact duplicates (counted in ``copies``). Each task holds one text partition in memory.
    """
    texts = materialise(
        select_keyed_texts(docs)
        .groupBy("text_hash", "text")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    n_documents, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_partitions = max(get_shuffle_partitions(docs), (n_bytes or 0) // _PARTITION_BYTES)

    # Each task consumes its whole partition before yielding. A worker that writes a lot of output
    # while a lot of input is still pending can deadlock on its socket.
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(
                byte_lengths(batch["text"]), _BLOCK_BYTES, _DUPLICATE_FLAG - 1
            )
        ]
        for block, rows in enumerate(blocks, TaskContext.get().partitionId() << 20):
            yield from _build_requests_and_postings(
                rows, block, shingle_words, n_partitions
            )

    def emit_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = _concat_message_batches(batches)
        yield from messages.filter(messages["postings"].is_valid()).to_batches()
        yield _build_frequency_replies(messages.filter(messages["postings"].is_null()))

    def emit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = _concat_message_batches(batches)
        for block in messages["block"].unique():
            block_messages = messages.filter(pc.equal(messages["block"], block))
            yield _assemble_vectors(block_messages, n_documents, min_shared)

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort the input so that block boundaries are deterministic across task retries.
    return (
        texts.sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(emit_requests, message_schema)
        .repartitionById(n_partitions, "part")
        .mapInArrow(emit_replies, message_schema)
        .repartition(n_partitions, "block")
        .mapInArrow(emit_vectors, _VECTOR_SCHEMA)
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each shingle.

    A text with at least one word but fewer than ``shingle_words`` is padded to a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_word = byte_lengths(tokens.flatten()) > 0
    words = tokens.flatten().dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_numpy(False)
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    n_words = np.bincount(
        tokens.value_parent_indices().to_numpy()[is_word], minlength=len(texts)
    )

    padded_lengths = np.where(n_words > 0, np.maximum(n_words, shingle_words), 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = padded[: offsets[-1]]
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes, padded[shift : shift + offsets[-1]])
    n_shingles = np.maximum(padded_lengths - shingle_words + 1, 0)
    doc_idx = np.repeat(np.arange(len(texts)), n_shingles)
    return doc_idx, splitmix64(hashes[concat_ranges(offsets[:-1], n_shingles)])


def _build_requests_and_postings(
    rows: pa.RecordBatch, block: int, shingle_words: int, n_partitions: int
) -> Iterator[pa.RecordBatch]:
    doc_idx, hashes = _hash_shingles(rows["text"], shingle_words)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    partition_ids = (splitmix64(distinct) % np.uint64(n_partitions)).astype(
        np.min_scalar_type(n_partitions)
    )
    # A stable sort keeps each document's shingles together, so the document indices compress well.
    order = np.argsort(partition_ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    postings = rank[encoded.indices.to_numpy()] << _ROW_INDEX_BITS | doc_idx
    postings, term_freqs = np.unique(postings, return_counts=True)
    counts = np.bincount(postings >> _ROW_INDEX_BITS).astype(np.uint16)
    flagged_counts = counts.copy()
    has_duplicates = rows["copies"].to_numpy() > 1
    flagged_counts[
        postings[has_duplicates[postings.astype(np.uint16)]] >> _ROW_INDEX_BITS
    ] |= _DUPLICATE_FLAG

    fingerprints = np.empty(len(order), _FINGERPRINT_DTYPE)
    fingerprints["low"], fingerprints["high"] = distinct[order], distinct[order] >> 32
    target_partitions, sizes = np.unique(partition_ids, return_counts=True)
    yield _build_message_batch(
        part=target_partitions,
        block=np.full(len(target_partitions), block),
        fingerprints=pack_binary(fingerprints, sizes),
        counts=pack_binary(flagged_counts, sizes),
    )
    index_arrays = map(
        pa.array, (counts, postings.astype(np.uint16), term_freqs.astype(np.uint32))
    )
    packed = _Postings(
        rows["doc_id"], rows["text_hash"], rows["copies"], *index_arrays
    ).to_bytes()
    yield _build_message_batch(
        part=splitmix64(np.array([block])) % n_partitions,
        block=[block],
        postings=[packed],
    )


def _build_frequency_replies(requests: pa.Table) -> pa.RecordBatch:
    fingerprints = unpack_binary(requests["fingerprints"], _FINGERPRINT_DTYPE)
    order = np.argsort(_fingerprints_to_uint64(fingerprints))
    shingle_ids = np.empty(len(order), np.int32)
    shingle_ids[order] = np.cumsum(
        value_change_mask(_fingerprints_to_uint64(fingerprints)[order]), dtype=np.int32
    )
    counts = unpack_binary(requests["counts"], np.uint16)
    doc_freqs = np.bincount(shingle_ids, counts % _DUPLICATE_FLAG).astype(np.float32)[
        shingle_ids
    ]
    is_shared = (doc_freqs > 1) | (counts >= _DUPLICATE_FLAG)
    sizes = byte_lengths(requests["fingerprints"]) // _FINGERPRINT_DTYPE.itemsize
    n_shared = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return _build_message_batch(
        part=requests["part"].to_numpy(),
        block=requests["block"].to_numpy(),
        fingerprints=pack_binary(fingerprints[is_shared], n_shared),
        counts=pack_binary(doc_freqs[is_shared], n_shared),
        is_shared=pack_binary(is_shared, sizes),
    )


def _assemble_vectors(
    messages: pa.Table, n_documents: int, min_shared: float
) -> pa.RecordBatch:
    postings = _Postings.from_bytes(messages["postings"].drop_null()[0].as_py())
    replies = messages.filter(messages["postings"].is_null()).sort_by("part")
    doc_idx, docs_per_shingle = (
        postings.owners.to_numpy(),
        postings.owners_per_shingle.to_numpy(),
    )
    doc_freqs = np.ones(len(docs_per_shingle))
    is_shared_shingle = unpack_binary(replies["is_shared"], bool)
    doc_freqs[is_shared_shingle] = unpack_binary(replies["counts"], np.float32)

    idf = np.repeat(_idf(doc_freqs, n_documents), docs_per_shingle)
    weights = ((1 + np.log(postings.occurrences.to_numpy())) * idf).astype(np.float32)
    is_shared_posting = np.repeat(is_shared_shingle, docs_per_shingle)
    private_weight, shared_weight = (
        np.bincount(doc_idx[mask], weights[mask], len(postings.doc_id)).astype(
            np.float64
        )
        for mask in (~is_shared_posting, is_shared_posting)
    )
    meets_min_shared = (shared_weight > 0) & (
        shared_weight >= min_shared * (shared_weight + private_weight)
    )

    shingles = _fingerprints_to_uint64(
        unpack_binary(replies["fingerprints"], _FINGERPRINT_DTYPE)
    )
    shingles = np.repeat(shingles, docs_per_shingle[is_shared_shingle])
    doc_idx, weights = doc_idx[is_shared_posting], weights[is_shared_posting]
    posting_idx = np.flatnonzero(meets_min_shared[doc_idx])
    posting_idx = posting_idx[
        np.argsort(doc_idx[posting_idx].astype(np.uint64) << 48 | shingles[posting_idx])
    ]
    rows, sizes = np.unique(doc_idx[posting_idx].astype(np.int64), return_counts=True)
    return pa.record_batch(
        {
            "row_id": messages["block"][0].as_py() << _ROW_INDEX_BITS | rows,
            "doc_id": postings.doc_id.take(rows),
            "text_hash": postings.text_hash.take(rows),
            "copies": postings.copies.take(rows),
            "private_weight": private_weight[rows],
            "shared_weight": shared_weight[rows],
            "shingles": pack_binary(shingles[posting_idx], sizes),
            "weights": pack_binary(weights[posting_idx], sizes),
        }
    )


def _idf(doc_freqs: np.ndarray, n_documents: int) -> np.ndarray:
    k = np.sqrt(n_documents)
    idf, max_idf = (1 + np.log((n_documents + k) / (n + k)) for n in (doc_freqs, 1))
    return np.maximum(idf, max_idf / _MAX_IDF_RATIO)


def _build_message_batch(**fields: object) -> pa.RecordBatch:
    n_rows = len(fields["part"])
    columns = [
        fields.get(field.name, pa.nulls(n_rows, field.type))
        for field in _MESSAGE_SCHEMA
    ]
    return pa.record_batch(columns, _MESSAGE_SCHEMA)


def _concat_message_batches(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(
        [batch.cast(_MESSAGE_SCHEMA) for batch in batches], _MESSAGE_SCHEMA
    )


def _fingerprints_to_uint64(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints["high"].astype(np.uint64) << 32 | fingerprints["low"]
