"""Cluster near-duplicates with SimHash (Charikar, STOC 2002) and covering LSH (Pagh, SODA 2016).

Every set of up to ``radius`` bits is excluded by some mask in a covering family, so two fingerprints within that
Hamming distance match under at least one mask. Unlike banding or bit sampling, this produces no false negatives.
"""

import math
import random
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    struct,
    xxhash64,
)

from fleet_telemetry.functions.sql import unique_column_name
from fleet_telemetry.llm.common import attach_lookup, apply_text_udf, read_table
from fleet_telemetry.operators.components import connected_components
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.scratch import materialize

BITS = 64
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint of the full text by bitwise majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lower-cased. Every occurrence of a shingle is counted. A text
    shorter than one shingle is treated as a single shingle, and null or blank text has fingerprint 0.
    """
    return apply_text_udf(partial(_fingerprint, width=shingle_words), "long", text)


def _fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` masks such that any set of ``radius`` bits is excluded by at least one mask.

    Each bit is assigned a non-zero vector over GF(2) of length ``radius + 1``, and mask ``v`` contains the bits whose
    vector has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal to some non-zero ``v``.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "The radius must be from 0 to 10; the number of masks doubles with each bit"
        )
    vectors = list(range(1, 2 ** (radius + 1)))
    bit_vectors = (
        random.Random(0).sample(vectors, len(vectors)) * math.ceil(BITS / len(vectors))
    )[:BITS]
    return [
        sum(
            ((bit_vector & v).bit_count() % 2) << bit
            for bit, bit_vector in enumerate(bit_vectors)
        )
        for v in vectors
    ]


def build_similarity_edges(
    fingerprints: DataFrame, radius: int = 4, block: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` that connect exactly the distinct fingerprints transitively linked within ``radius``.

    To handle skew, a bucket with more than ``block`` fingerprints is hash-partitioned into blocks of about that size,
    and each pair of blocks forms a separate tile. Every comparison is still made, but no task holds an entire hot
    bucket. Tasks emit spanning trees rather than all matching pairs.
    """
    masks = lit(np.array(covering_masks(radius), np.uint64).view(np.int64).tolist())
    # Hash collisions between buckets are harmless: they only add comparisons.
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint", bucket
    )
    candidate_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket", f"ceil(count / {block}) blocks")
    )
    tiles = (
        join_lookup(bucketed, candidate_buckets, ["bucket"], "inner")
        .selectExpr("*", "pmod(xxhash64(fingerprint, bucket), blocks) AS own")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0L, blocks - 1), own)) AS other"
        )
        .groupBy("bucket", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def compute_tile_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch["members"], radius) for batch in batches)

    return tiles.select("members").mapInArrow(compute_tile_edges, "a long, b long")


def _spanning_edges(tiles: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs in each tile by increasing offset and merge those within ``radius`` using union-find."""
    members = tiles.flatten().to_numpy()
    sizes = tiles.value_lengths().to_numpy()
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    root = np.arange(len(fingerprints))
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < tile_end[left]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        a = node_ids[matches]
        b = node_ids[matches + offset]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    is_merged = root != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_merged], "b": fingerprints[root[is_merged]]}
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int, block: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and cluster representative ``keeper`` (null for singletons)."""
    fingerprinted = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    unique_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
    )
    components = connected_components(
        build_similarity_edges(unique_fingerprints, radius, block)
    ).toDF("fingerprint", "component")
    clusters = materialize(
        join_lookup(unique_fingerprints, components, ["fingerprint"])
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    ).alias("keeper")
    representatives = join_lookup(
        clusters, clusters.groupBy("component").agg(representative), ["component"]
    )
    return join_lookup(
        fingerprinted, representatives.select("fingerprint", "keeper"), ["fingerprint"]
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, block: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``radius``. Identical fingerprints are deduplicated
    first, and no text is shuffled. Null and blank texts are clustered like any others, duplicate rows are preserved,
    and other columns are ignored. ``component_id`` is null only if all ids in the cluster are null.
    """
    clustered = _with_representatives(docs, shingle_words, radius, block)
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, block: int = 512
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each ``cluster_near_duplicates`` cluster.

    Ties on id are broken by the smallest fingerprint, then the smallest text.
    """
    is_representative = isnull("keeper") | expr(
        "keeper.doc_id <=> doc_id AND keeper.fingerprint = fingerprint"
    )
    flagged = _with_representatives(docs, shingle_words, radius, block).withColumn(
        "stays", is_representative
    )
    id_stats = flagged.groupBy("doc_id").agg(
        count("*").alias("n"), bool_or("stays").alias("stays")
    )
    excluded_ids = materialize(id_stats.filter("n > 1 OR NOT stays"))
    unique_docs = attach_lookup(docs, excluded_ids, ["doc_id"], "anti")
    ambiguous_ids = excluded_ids.filter("stays")
    if ambiguous_ids.isEmpty():
        return unique_docs

    # A non-unique id cannot identify the row to keep, so recompute fingerprints for those rows only.
    fingerprint_col = unique_column_name(docs, "own_fingerprint")
    ambiguous_docs = attach_lookup(docs, ambiguous_ids, ["doc_id"], "semi").withColumn(
        fingerprint_col, simhash("text", shingle_words)
    )
    representative_keys = attach_lookup(
        flagged.filter("stays"), ambiguous_ids, ["doc_id"], "semi"
    ).selectExpr("doc_id", f"fingerprint {fingerprint_col}")
    candidates = attach_lookup(
        ambiguous_docs,
        representative_keys.distinct(),
        ["doc_id", fingerprint_col],
        "semi",
    )
    deduplicated = candidates.groupBy(fingerprint_col).agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*").drop(fingerprint_col))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate cluster at Hamming radius 4."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
