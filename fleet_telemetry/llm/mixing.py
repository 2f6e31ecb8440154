"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

A source's target gives each of its documents the same fractional number of copies. Rounding these independently
would miss the target by many documents. Instead, probability mass is shifted between two documents at a time,
preserving their expected word count, until one probability is 0 or 1. The unresolved document is paired with the
next one, and each task's remaining document is passed up a tree of tasks.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleet_telemetry.functions.sql import unique_column_name
from fleet_telemetry.llm.common import (
    attach_lookup,
    apply_text_udf,
    read_table,
    uniform,
)
from fleet_telemetry.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

SOURCE_WEIGHTS = (3, 1, 2)
# Targets are computed on the driver, one row per source. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``budget * sum(sizes)`` by weight, capping each at ``max_epochs * size`` and redistributing the excess."""
    shares = [Fraction(weight) for weight in weights]
    caps = [Fraction(max_epochs) * size for size in sizes]
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_shares = sum(shares)
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        targets[i] = min(caps[i], remaining_words * shares[i] / remaining_shares)
        remaining_words = remaining_words - targets[i]
        remaining_shares = remaining_shares - shares[i]
    return targets


def pivotal_sample(
    probs: list[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1 in place, preserving expectations and the size-weighted sum."""
    pivot = None
    for i, draw in enumerate(draws):
        if pivot is not None:
            mass = probs[pivot] * sizes[pivot] + probs[i] * sizes[i]
            to_pivot = (
                (1.0, (mass - sizes[pivot]) / sizes[i])
                if mass >= sizes[pivot]
                else (mass / sizes[pivot], 0.0)
            )
            to_current = (
                ((mass - sizes[i]) / sizes[pivot], 1.0)
                if mass >= sizes[i]
                else (0.0, mass / sizes[i])
            )
            pivot_wins = (
                draw * (to_pivot[0] - to_current[0]) < probs[pivot] - to_current[0]
            )
            probs[pivot], probs[i] = to_pivot if pivot_wins else to_current
        pivot = next(
            (j for j in (pivot, i) if j is not None and 0 < probs[j] < 1), None
        )
    return probs


def _sample_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    probs = pivotal_sample(
        *(node[name].to_pylist() for name in ("chance", "size", "draw"))
    )
    return node.set_column(
        node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
    )


def _hierarchical_pivotal_sample(
    leaves: DataFrame, width: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling per source and ``node``, passing the unresolved rows of ``fan_in`` nodes to their parent."""
    resolved = []
    is_fractional = expr("chance > 0 AND chance < 1")
    while True:
        resolved.append(leaves.filter(~is_fractional))
        pending = leaves.filter(is_fractional).withColumn(
            "draw", uniform(seed, lit(len(resolved)), "doc_id", "source")
        )
        leaves = materialize(
            pending.groupBy("source", "node")
            .applyInArrow(_sample_node, pending.schema)
            .drop("draw")
        )
        if width <= 1:
            return reduce(DataFrame.unionByName, resolved, leaves)
        leaves = leaves.withColumn("node", expr(f"node DIV {fan_in}"))
        width = math.ceil(width / fan_in)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> pa.Table:
    """Return one row per source with ``documents``, ``source_size``, ``target``, ``whole`` and ``chance``.

    ``whole`` and ``chance`` are the integer and fractional parts of the number of copies per document.
    """
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    weight_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    if min([budget, max_epochs, *weight_by_source.values()]) < 0:
        raise ValueError("Weights, budget and epochs cannot be negative")
    targets = compute_capped_targets(
        sizes, [weight_by_source.get(name, 0) for name in names], budget, max_epochs
    )
    rates = [target / max(size, 1) for target, size in zip(targets, sizes)]
    return (
        sources.append_column("target", pa.array(map(float, targets), pa.float64()))
        .append_column("whole", pa.array(map(int, rates), pa.int64()))
        .append_column(
            "chance", pa.array([float(rate % 1) for rate in rates], pa.float64())
        )
    )


def plan_mix(
    word_counts: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Return ``source_size``, ``target`` and ``copies`` for each ``doc_id`` and ``source`` in ``word_counts``.

    ``word_counts`` must also have a ``size`` column. ``weights`` is either a mapping from source to weight (0 if
    absent) or a sequence that is cycled over the sources in code point order, nulls last. See
    ``compute_capped_targets`` for how targets are allocated.

    A document's copy count is its source's epoch count, rounded up or down without bias. The last unresolved
    document per source is rounded to the nearest integer instead, so a source misses its target by at most half a
    document. Tasks hold about ``fan_in`` documents at a time, regardless of source size. The result depends on
    ``seed`` but not on partitioning.

    Null is treated as a source of its own. Rows with the same ID and source, including nulls, are merged into one
    document with their summed size. Documents of size 0 get no copies.
    """
    doc_sizes = materialize(
        word_counts.groupBy("doc_id", "source").agg(
            coalesce(F.sum("size"), lit(0)).alias("size")
        )
    )
    source_targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    leaves = attach_lookup(
        doc_sizes, word_counts.sparkSession.createDataFrame(source_targets), ["source"]
    ).withColumns(
        {
            "node": pmod(
                xxhash64("doc_id", lit(seed)), ceil(col("documents") / fan_in)
            ),
            "whole": expr("if(size > 0, whole, 0)"),
            "chance": expr("if(size > 0, chance, 0)"),
        }
    )
    width = math.ceil(max(source_targets["documents"].to_pylist(), default=0) / fan_in)
    copies = expr("whole + int(chance >= 0.5) AS copies")
    return _hierarchical_pivotal_sample(leaves, width, fan_in, seed).select(
        "doc_id", "source", "source_size", "target", copies
    )


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size``: its word count, split on ASCII whitespace (0 if null)."""
    return docs.select(
        "doc_id",
        "source",
        apply_text_udf(lambda text: len(text.split()), "long", "text").alias("size"),
    )


def mix_documents(
    docs: DataFrame, weights: Weights = SOURCE_WEIGHTS, **options
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its copy count from ``plan_mix``, which receives ``options``."""
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mix(compute_word_counts(docs), weights, **options).select(
        "doc_id", "source", col("copies").alias(copies_col)
    )
    sampled = attach_lookup(
        docs, plan.filter(col(copies_col) > 0), ["doc_id", "source"], "inner"
    )
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two epochs per source."""
    word_counts = materialize(
        compute_word_counts(read_table(spark, data_dir, "documents"))
    )
    planned = attach_lookup(
        word_counts, plan_mix(word_counts, SOURCE_WEIGHTS), ["doc_id", "source"]
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
