"""Distributed SentencePiece encoding and decoding that produces the same IDs as the model's own encoder.

Texts are never exploded to one row per word. The most frequent words are segmented once and broadcast. Each text's
remaining words are segmented along with that text's join key, collected into one list and joined back to the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    length,
    log2,
    octet_length,
    struct,
    xxhash64,
)

from fleet_telemetry.functions.sql import unique_column_name
from fleet_telemetry.llm.common import (
    concat_slices,
    map_slices,
    read_table,
    utf8,
    with_struct_fields,
)
from fleet_telemetry.llm.piece_lattice import segment_words
from fleet_telemetry.llm.piece_vocabulary import Vocabulary, load_vocabulary
from fleet_telemetry.sources.scratch import (
    freeing_shuffles,
    materialize,
    short_lived_scratch,
)

_IDS_TYPE = pa.list_(pa.int32())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_bytes: int = 16 * 2**20,
    longest_word: int = 256,
) -> DataFrame:
    """Add the piece ``ids`` of each row's full ``text``, and ``round_trip``: whether they decode back to that text.

    Null and empty texts get no IDs, duplicate rows are each encoded, and existing columns with the same names are
    overwritten.

    The two limits never affect the result. At most ``broadcast_bytes`` of words are broadcast, with at most one ID
    per byte. Words of up to ``longest_word`` characters are segmented with the lattice, which bounds its group
    sizes; longer runs that cannot be split are encoded sequentially inside the UDF.
    """
    key_col = unique_column_name(docs, "text_key")
    rare_col = unique_column_name(docs, "rare_words")
    # Including doc_id spreads duplicate texts across tasks. A key collision only results in a longer word list.
    keyed = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    texts = keyed.select(col(key_col).alias("key"), utf8("text").alias("text"))
    common_words, rare_bytes = _broadcast_common_words(
        texts, vocabulary, broadcast_bytes, longest_word
    )
    rare_words = (
        segment_words(
            _extract_rare_words(texts, vocabulary, common_words, longest_word),
            vocabulary,
            rare_bytes,
            deal_by="key",
        )
        .groupBy(col("key").alias(key_col))
        .agg(collect_list(struct("word", "ids")).alias(rare_col))
    )

    def assemble_ids(
        common_table: pa.Table, texts: pa.Array, rare_entries: pa.Array
    ) -> pa.Array:
        words = vocabulary.words(texts)
        dict_encoded = words.values.dictionary_encode()
        common_matches = common_table.filter(
            pc.is_in(common_table["word"], dict_encoded.dictionary)
        )
        joined_words, joined_ids = rare_entries.flatten().flatten()
        long_words = dict_encoded.dictionary.filter(
            pc.greater(pc.utf8_length(dict_encoded.dictionary), longest_word)
        )
        long_ids = (
            vocabulary.word_encoder().encode(long_words.to_pylist(), num_threads=1)
            if len(long_words)
            else []
        )
        lookup_words = _cast_and_concat(
            [*common_matches["word"].chunks, joined_words, long_words],
            pa.large_string(),
        )
        lookup_ids = _cast_and_concat(
            [*common_matches["ids"].chunks, joined_ids, pa.array(long_ids, _IDS_TYPE)],
            _IDS_TYPE,
        )
        ids_per_word = lookup_ids.take(
            pc.index_in(dict_encoded.dictionary, lookup_words)
        ).take(dict_encoded.indices)
        if ids_per_word.null_count:
            raise RuntimeError("The texts changed while they were being encoded")
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def encode_and_verify(
        common_table: pa.Table, texts: pa.Array, rare_entries: pa.Array
    ) -> pa.Array:
        ids = assemble_ids(common_table, texts, rare_entries)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(vocabulary.decode(ids), texts)], ["ids", "round_trip"]
        )

    @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
        return concat_slices(
            map_slices(
                partial(encode_and_verify, _deserialize_common_words(common_words)),
                pc.binary_length(texts),
                texts,
                rare_entries,
            )
        )

    return with_struct_fields(
        keyed.join(rare_words, key_col, "left"), encode(utf8("text"), rare_col)
    ).drop(key_col, rare_col)


@short_lived_scratch()
def _broadcast_common_words(
    texts: DataFrame, vocabulary: Vocabulary, max_bytes: int, longest_word: int
) -> tuple[Broadcast, int]:
    """Broadcast the most frequent words that fit in ``max_bytes``, along with their IDs.

    Return the broadcast and the total size in bytes of all occurrences of the remaining words.
    """
    spark = texts.sparkSession
    with freeing_shuffles(spark):
        word_counts = materialize(_count_words(texts, vocabulary, longest_word))
        # Four frequency buckets per doubling of the count, so at most 256 rows are collected.
        bucket = floor(4 * log2("uses"))
        size = octet_length("word")
        buckets = sorted(
            word_counts.groupBy(bucket)
            .agg(F.sum(size), F.sum(size * col("uses")))
            .collect()
        )
        selected_bytes = 0
        while buckets and selected_bytes + buckets[-1][1] <= max_bytes:
            selected_bytes += buckets.pop()[1]
        common_words = word_counts.filter(
            bucket > (buckets[-1][0] if buckets else -1)
        ).select("word")
        table = segment_words(common_words, vocabulary, selected_bytes).toArrow()
    table = table.cast(
        pa.schema({"word": pa.large_string(), "ids": _IDS_TYPE})
    ).combine_chunks()
    # Compress the broadcast because every node stores a copy on disk.
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return spark.sparkContext.broadcast(sink.getvalue().to_pybytes()), sum(
        total_bytes for _, _, total_bytes in buckets
    )


def _deserialize_common_words(common_words: Broadcast) -> pa.Table:
    return pa.ipc.open_stream(common_words.value).read_all()


def _count_words(
    texts: DataFrame, vocabulary: Vocabulary, longest_word: int
) -> DataFrame:
    """Return each distinct ``word`` and its occurrence count, ``uses``, pre-aggregated map-side before the shuffle."""

    def count_slice(texts: pa.Array) -> pa.RecordBatch:
        value_counts = vocabulary.words(texts).values.value_counts()
        return pa.record_batch(
            [value_counts.field(0).cast(pa.string()), value_counts.field(1)],
            ["word", "uses"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map_slices(
                count_slice, pc.binary_length(batch["text"]), batch["text"]
            )

    counts = (
        texts.select("text")
        .mapInArrow(count_partition, "word string, uses long")
        .filter(length("word") <= longest_word)
    )
    return counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _extract_rare_words(
    texts: DataFrame, vocabulary: Vocabulary, common_words: Broadcast, longest_word: int
) -> DataFrame:
    """Return ``(key, word)`` rows for each text's words that were not broadcast, which excludes the hot words."""

    def extract_slice(
        known_words: pa.ChunkedArray, keys: pa.Array, texts: pa.Array
    ) -> pa.RecordBatch:
        words = vocabulary.words(texts)
        dict_encoded = words.values.dictionary_encode()
        is_rare = np.ones(len(dict_encoded.dictionary), bool)
        is_rare[
            pc.index_in(known_words, dict_encoded.dictionary).drop_null().to_numpy()
        ] = False
        rare_indices = np.flatnonzero(is_rare[dict_encoded.indices.to_numpy()])
        text_keys = keys.take(
            words.offsets.to_numpy().searchsorted(rare_indices, side="right") - 1
        )
        return pa.record_batch(
            [text_keys, words.values.take(rare_indices).cast(pa.string())],
            ["key", "word"],
        )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extract_rare = partial(
            extract_slice, _deserialize_common_words(common_words)["word"]
        )
        for batch in batches:
            yield from map_slices(
                extract_rare,
                pc.binary_length(batch["text"]),
                batch["key"],
                batch["text"],
            )

    return texts.mapInArrow(extract_partition, "key long, word string").filter(
        length("word") <= longest_word
    )


def _cast_and_concat(arrays: list[pa.Array], data_type: pa.DataType) -> pa.Array:
    return pa.concat_arrays([array.cast(data_type) for array in arrays])


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece IDs back to the original text, except that a literal ``▁`` is decoded as a space.

    A null array decodes to an empty string. Control IDs, the unknown ID, null elements and out-of-vocabulary IDs
    are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = (
            text
            for decoded in map_slices(vocabulary.decode, ids.value_lengths(), ids)
            for text in decoded.to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode(ids)


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, piece ``ids``, piece count ``n_pieces`` and ``round_trip`` check result."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it round-trips."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
