import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from fleet_telemetry.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_similarity_edges,
    cluster_near_duplicates,
    simhash,
    simhash_classes,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, values


def find_connected_components(nodes, edges) -> set:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(map(frozenset, components.values()))


def find_pairs_within_radius(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", range(5))
def test_every_bit_difference_within_radius_is_disjoint_from_some_mask(radius):
    differences = np.array(
        list(map(sum, combinations([1 << bit for bit in range(64)], radius))), np.uint64
    )
    masks = covering_masks(radius)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()
    assert min(mask.bit_count() for mask in masks) >= 32


def test_fingerprints_match_bitwise_majority_of_shingle_hashes(spark):
    texts = [*make_edge_case_texts(500), "a b c d e", "A B C D"]
    shingles = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles += [
            (doc_id, " ".join(words[i : i + 4]))
            for i in range(max(len(words) - 3, bool(words)))
        ]
    shingle_hashes = (
        create_df(spark, shingles, "number int, shingle string")
        .select("number", xxhash64("shingle"))
        .collect()
    )
    fingerprints = values(
        documents(spark, texts).withColumn("print", simhash("text")),
        "print",
        by=["doc_id"],
    )
    for doc_id, fingerprint in enumerate(fingerprints):
        doc_hashes = [
            value
            for shingle_doc_id, value in shingle_hashes
            if shingle_doc_id == doc_id
        ]
        assert fingerprint % 2**64 == sum(
            (2 * sum(h >> bit & 1 for h in doc_hashes) > len(doc_hashes)) << bit
            for bit in range(64)
        )


@pytest.mark.parametrize("block", [512, 8])
def test_similarity_edges_yield_same_components_as_brute_force(spark, block):
    rng, fingerprints = random.Random(0), set()
    for n_steps, n_mutable_bits in [(250, 14), (60, 64), (60, 64)]:
        value, bit_positions = rng.getrandbits(64), rng.sample(
            range(64), n_mutable_bits
        )
        for _ in range(n_steps):
            value ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(value - 2**63)
    edges = build_similarity_edges(
        create_df(spark, [(fp,) for fp in fingerprints], "fingerprint bigint"),
        block=block,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    assert (
        len(edges) < len(find_pairs_within_radius(fingerprints))
        and len(find_connected_components(fingerprints, edges)) > 10
    )


@pytest.mark.usefixtures("tight_limits")
def test_clusters_skewed_duplicates_near_duplicates_and_blanks_without_broadcast(spark):
    text = prose(1, 3000)
    texts = [prose(2), None, " ", text + " more", *[text] * 60, text.upper()]
    clusters_df = cluster_near_duplicates(
        with_colliding_columns(documents(spark, texts))
    )
    assert values(clusters_df, "component_id", by=["doc_id"]) == [0, 1, 1] + [3] * 62


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = map(prose, range(5))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (None, a),
        (None, c),
        (None, c),
        (5, d),
        (5, d.upper()),
        (6, e),
        (7, e),
    ]
    ids, texts = zip(*rows)
    docs = with_colliding_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (1, a),
        (2, b),
        (5, d.upper()),
        (6, e),
    ]
    assert deduplicated_df.columns == docs.columns


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_clustering(spark, fleet):
    rows = [
        (row.doc_id, int(row.fingerprint, 16), row.component_id)
        for row in simhash_classes(spark, fleet).collect()
    ]
    fingerprints = {fingerprint for _, fingerprint, _ in rows}
    for members in find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    ):
        cluster_rows = [row for row in rows if row[1] in members]
        assert {component_id for _, _, component_id in cluster_rows} == {
            min(cluster_rows)[0]
        }
    assert len(rows) == 1000
