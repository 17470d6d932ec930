"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

TF-IDF downweights boilerplate: different pages that share a long footer do not match, while copies
that differ only in their footer do.

1. Rows with identical vectors, such as exact duplicates, are collapsed into one *node*.
2. Each node's signature of consistent weighted samples is split into LSH bands, and nodes with an
   equal band share a bucket.
3. Buckets with the same representative member, their *pivot*, form a candidate group.
4. Groups are partitioned into *tiles* of bounded size. Each tile computes the exact weighted
   Jaccard similarity of members that share a band and are not yet connected, and returns spanning
   edges.
5. In a multi-tile group, members outside the largest component are then compared against all other
   tiles, so every candidate pair is either verified or already connected.

The cost of step 5 is proportional to a group's size times the number of members outside its largest
component. All other steps scale linearly.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from holdfast.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)
from holdfast.llm.components import connected_components
from holdfast.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key_columns,
)
from holdfast.llm.scratch import get_shuffle_partitions, materialise
from holdfast.llm.shingles import build_shingle_vectors
from holdfast.llm.weighted_minhash import WeightedMinHashSampler
from holdfast.operators.skew import lookup_join

# Weights are single-precision, so a similarity may be underestimated by up to this amount.
_ROUNDING_TOLERANCE = 1e-6

# Per-member overhead in a tile, excluding the vector. Also bounds the number of members per tile.
_MEMBER_BYTES = 1024


@dataclass(frozen=True)
class NearDuplicateRules:
    """Configuration for near-duplicate detection.

    With the defaults, the LSH false negative rate for a pair at the threshold is about 1 in 14,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0
    tile_bytes: int = 4 << 20


def mark_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_duplicate`` columns.

    A class is a connected component of the similarity graph. Its ID is its smallest ``doc_id``, and
    all other members are marked as duplicates; null IDs sort last and the text hash breaks ties.
    Matching ignores case and spacing. A text shorter than one shingle matches only its copies, and
    a text that is null or has no words forms a singleton class. Repeated rows count towards
    ``class_size`` and get the same result.
    """
    return (
        join_on_document_key(docs, _find_duplicate_classes(docs, rules))
        .withColumn("class_id", coalesce("class_id", col("doc_id").cast("long")))
        .fillna({"class_size": 1, "is_duplicate": False})
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep one row per class, without adding columns.

    Rows with the same ID and text are also deduplicated.
    """
    # Make temporary names longer than any input column name to avoid collisions.
    key_col, row_num_col, duplicate_col = (
        "_" * max(map(len, docs.columns)) + suffix for suffix in "abc"
    )
    duplicates = (
        _find_duplicate_classes(docs, rules)
        .where("is_duplicate")
        .select(
            struct(*DOCUMENT_KEY).alias(key_col),
            col("is_duplicate").alias(duplicate_col),
        )
    )
    tiebreak_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns
    )
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*tiebreak_cols)))
    # Rows with the same key are pruned before the shuffle, and the join reuses its partitioning.
    return (
        docs.withColumn(
            key_col,
            struct(*document_key_columns()).cast(duplicates.schema[key_col].dataType),
        )
        .withColumn(row_num_col, row_number().over(dedup_window))
        .where(col(row_num_col) == 1)
        .join(duplicates, key_col, "left")
        .where(isnull(duplicate_col))
        .drop(key_col, row_num_col, duplicate_col)
    )


def _find_duplicate_classes(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return the class columns for each ``DOCUMENT_KEY`` in a class with two or more members."""
    content = concat("shingles", "weights")
    digest_input = when(col("private_weight") == 0, content).otherwise(
        expr("binary(string(row_id))")
    )
    vectors = build_shingle_vectors(
        docs, rules.shingle_words, rules.threshold - _ROUNDING_TOLERANCE
    )
    vectors = materialise(vectors.withColumn("digest", unhex(md5(digest_input))))

    sort_key = struct(isnull("doc_id").alias("no_id"), *DOCUMENT_KEY)
    nodes = materialise(
        _compute_signatures(vectors, rules)
        .groupBy("digest", "size", "novelty", "bands")
        .agg(
            F.min("row_id").alias("node"),
            F.min(sort_key).alias("first"),
            F.sum("copies").alias("n"),
        )
    )
    labelled_nodes = _with_component(nodes, _find_components(nodes, vectors, rules))
    component_stats = materialise(
        labelled_nodes.groupBy("component")
        .agg(F.min("first").alias("keeper"), F.sum("n").alias("class_size"))
        .where("class_size > 1")
    )
    classes = lookup_join(
        labelled_nodes, component_stats, "component", spread_by="node"
    )
    classes = classes.select("digest", "keeper", "class_size")
    text_classes = lookup_join(
        vectors.select("digest", "text_hash"), classes, "digest", "text_hash"
    )
    doc_keys = materialise(docs.select(*document_key_columns()))
    return (
        lookup_join(
            doc_keys,
            materialise(text_classes.drop("digest")),
            "text_hash",
            spread_by="doc_id",
        )
        .select(
            *DOCUMENT_KEY,
            col("keeper.doc_id").alias("class_id"),
            "class_size",
            (col("keeper") != sort_key).alias("is_duplicate"),
        )
        .distinct()
    )


def _compute_signatures(vectors: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Replace each vector with its LSH ``bands``, ``size`` in bytes and ``novelty``.

    ``novelty`` is the ratio of private to shared shingle weight.
    """
    n_bands = rules.bands
    n_samples = rules.bands * rules.samples_per_band
    seed = rules.seed
    df = vectors.withColumns(
        {
            "size": length("shingles") + length("weights") + _MEMBER_BYTES,
            "novelty": col("private_weight") / col("shared_weight"),
        }
    )
    passthrough_schema = df.select(
        "row_id", *DOCUMENT_KEY, "copies", "digest", "size", "novelty"
    ).schema

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedMinHashSampler(n_samples, seed)
        for batch in batches:
            digest_indices = batch["digest"].dictionary_encode().indices
            distinct_rows = batch.take(np.unique(digest_indices, return_index=True)[1])
            bands = [
                sampler.band_keys(*_to_weighted_set(row), n_bands)
                for row in distinct_rows.to_pylist()
            ]
            bands = pa.array(bands, pa.list_(pa.int64())).take(digest_indices)
            yield batch.select(passthrough_schema.names).append_column("bands", bands)

    return df.mapInArrow(
        compute_bands, f"{passthrough_schema.toDDL()}, bands array<long>"
    )


def _to_weighted_set(vector: Mapping[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.frombuffer(vector["shingles"], np.uint64)
    weights = np.frombuffer(vector["weights"], np.float32)
    if not vector["private_weight"]:
        return shingles, weights
    # Represent all private shingles with a single element that is unique to this text.
    private_shingle = np.int64(vector["text_hash"]).view(np.uint64)
    return np.append(shingles, private_shingle), np.append(
        weights, vector["private_weight"]
    )


def _find_components(
    nodes: DataFrame, vectors: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    members = materialise(_find_candidate_groups(nodes))
    candidates = nodes.select("node", "bands").join(members, "node", "left_semi")
    candidate_vectors = materialise(
        candidates.join(vectors.withColumnRenamed("row_id", "node"), "node")
    )
    oversized_groups = materialise(_count_slices(members, rules).where("slices > 1"))
    members = lookup_join(members, oversized_groups, "pivot", "node", "left").fillna(
        {"slices": 1}
    )
    # Replicate the pivot to every tile of its group, which usually connects them in one pass.
    tiles = when(expr("node = pivot"), _all_slice_indices("slices")).otherwise(
        array(_node_slice_index("slices"))
    )
    assignments = members.select(
        "node", col("node").alias("component"), "pivot", explode(tiles)
    )
    components = connected_components(
        _find_verified_edges(assignments, candidate_vectors, rules)
    )
    if oversized_groups.isEmpty():
        return components

    members = materialise(_with_component(members.where("slices > 1"), components))
    extra_edges = materialise(
        _find_verified_edges(
            _assign_unmatched_to_tiles(members, rules), candidate_vectors, rules
        )
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components))


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``pivot``, ``node``) pairs from buckets with more than one node."""
    entries = nodes.select(
        "node", "size", "novelty", "n", explode("bands").alias("bucket")
    )
    # A text with no unique content and many copies is most likely the original.
    representative = F.min(struct("novelty", -col("n"), "node"))
    pivots = (
        entries.groupBy("bucket")
        .agg(representative["node"].alias("pivot"), count("*").alias("n_nodes"))
        .where("n_nodes > 1")
    )
    return (
        lookup_join(entries, pivots, "bucket", "node")
        .select("pivot", "node", "size")
        .distinct()
    )


def _assign_unmatched_to_tiles(
    members: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Assign tiles that pair each slice of unmatched members with every slice of their group.

    A member is unmatched if it is outside its group's largest component.
    """
    largest_components = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    unmatched = materialise(
        lookup_join(members, largest_components, "pivot", "node").where(
            "component != largest"
        )
    )
    unmatched_slice_counts = materialise(
        _count_slices(unmatched, rules).withColumnRenamed("slices", "visits")
    )

    def assign_tiles(
        df: DataFrame, unmatched_slice: Column, member_slice: Column
    ) -> DataFrame:
        joined = lookup_join(df, unmatched_slice_counts, "pivot", "node")
        return joined.select(
            "node",
            "component",
            "pivot",
            unmatched_slice.alias("visit"),
            member_slice.alias("slice"),
        )

    unmatched_assignments = assign_tiles(
        unmatched, _node_slice_index("visits"), explode(_all_slice_indices("slices"))
    )
    return unmatched_assignments.unionByName(
        assign_tiles(
            members, explode(_all_slice_indices("visits")), _node_slice_index("slices")
        )
    )


def _count_slices(members: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    return members.groupBy("pivot").agg(
        ceil(F.sum("size") / rules.tile_bytes).alias("slices")
    )


def _node_slice_index(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_slice_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_verified_edges(
    assignments: DataFrame, nodes: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Return edges between components whose members pass the similarity check within a tile.

    All columns of ``assignments`` other than ``node`` and ``component`` form the tile key.
    """
    threshold = rules.threshold - _ROUNDING_TOLERANCE
    tile_cols = assignments.drop("node", "component").columns

    def find_tile_edges(members: pa.Table) -> pa.Table:
        return _find_spanning_edges(members, threshold)

    tile_members = assignments.join(nodes, "node").repartition(
        get_shuffle_partitions(assignments), *tile_cols
    )
    return tile_members.groupBy(*tile_cols).applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _find_spanning_edges(members: pa.Table, threshold: float) -> pa.Table:
    """Merge the components of a tile's similar members and return edges from old to new IDs."""
    members = members.sort_by("private_weight")
    sizes = byte_lengths(members["shingles"]) // 8
    offsets = lengths_to_offsets(sizes)
    shingles = pa.array(
        unpack_binary(members["shingles"], np.uint64)
    ).dictionary_encode()
    shingle_ids = shingles.indices.to_numpy()
    weights = unpack_binary(members["weights"], np.float32)
    shared_weight = members["shared_weight"].to_numpy()
    total_weight = shared_weight + members["private_weight"].to_numpy()
    bands = (
        members["bands"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )

    initial_labels = members["component"].to_numpy()
    labels = initial_labels.copy()
    dense_weights = np.zeros(len(shingles.dictionary), np.float32)
    for i in range(len(members) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        max_overlap = np.minimum(shared_weight[i], shared_weight[candidates])
        candidates = candidates[
            max_overlap
            >= threshold * (total_weight[i] + total_weight[candidates] - max_overlap)
        ]
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[i], offsets[i + 1])
        candidate_positions = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingle_ids[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[shingle_ids[candidate_positions]],
            weights[candidate_positions],
        )
        dense_weights[shingle_ids[row_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matches = candidates[
            overlap
            >= threshold * (total_weight[i] + total_weight[candidates] - overlap)
        ]
        labels_to_merge = labels[np.append(matches, i)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != initial_labels
    return pa.table({"node": initial_labels[changed], "other": labels[changed]})
