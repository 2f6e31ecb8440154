"""Optimal segmentation of words into pieces, implemented as a join followed by a Viterbi fold.

For a unigram model, a path's cost is the negated sum of its piece scores. BPE uses the same fold with a different
cost: it always applies the best-ranked merge, leftmost first, so its segmentation is the one with the
lexicographically smallest sorted list of merges. Appending a piece preserves that order, which is all Viterbi needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr

from fleet_telemetry.llm.piece_vocabulary import PIECE_MARK, POSITION_STRIDE, Vocabulary

# Each character produces about three edges, so a task sorts tens of megabytes and does not spill.
_CHARACTERS_PER_TASK = 200_000

# A path is encoded as a single array, which Spark compares much faster than a struct. For BPE it holds the sorted
# marks (packed integers) of its merges and pieces; for a unigram model, its cost followed by the marks of its pieces.
_POSITIONED_MARKS = (
    f"transform(edge.marks, mark -> mark + edge.start * {POSITION_STRIDE}L)"
)
_BPE_STEP = f"sort_array(flatten(array(best[edge.start], {_POSITIONED_MARKS})))"
_UNIGRAM_STEP = f"array(best[edge.start][0] + edge.cost) || slice(best[edge.start], 2, stop) || {_POSITIONED_MARKS}"
# Sentinel ID for an out-of-vocabulary character.
_NO_PIECE = POSITION_STRIDE - 1


def segment_words(
    words: DataFrame, vocabulary: Vocabulary, characters: int, deal_by: str = "word"
) -> DataFrame:
    """Deduplicate ``words`` and add the piece ``ids`` of each ``word``. Null and empty words are dropped.

    Rows are repartitioned by ``deal_by`` before being exploded, so grouping the edges needs no further shuffle. The
    partition count is derived from ``characters``, the total character count. The piece table is broadcast; its
    size is bounded by the model file.

    Out-of-vocabulary characters fall back to their UTF-8 bytes. Ties between unigram paths are broken by the
    smallest IDs. Runtime is quadratic in word length.
    """
    pieces = words.sparkSession.createDataFrame(vocabulary.pieces)
    marks = f"coalesce(marks, array({PIECE_MARK + _NO_PIECE}L))"
    lattices = (
        words.filter("word != ''")
        .repartition(1 + characters // _CHARACTERS_PER_TASK, deal_by)
        .distinct()
        .selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {vocabulary.longest_piece}, 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substr(word, start + 1, stop - start) AS piece")
        .join(broadcast(pieces), "piece", "left")
        .filter("marks IS NOT NULL OR stop = start + 1")
        .selectExpr(
            "*",
            f"struct(start, stop, coalesce(cost, 0) AS cost, {marks} AS marks) AS edge",
        )
        .groupBy(*words.columns)
        .agg(collect_list("edge").alias("edges"))
    )
    best_path = f"""
        aggregate(
            sequence(1, length(word)),
            array(array(0L)),
            (best, stop) -> flatten(array(best, array(array_min(transform(
                filter(edges, edge -> edge.stop = stop),
                edge -> {_BPE_STEP if vocabulary.is_bpe else _UNIGRAM_STEP}
            ))))),
            best -> element_at(best, -1)
        )"""
    piece_id = f"int(mark % {POSITION_STRIDE})"
    character = (
        f"substr(word, int((mark - {PIECE_MARK}L) DIV {POSITION_STRIDE}) + 1, 1)"
    )
    byte_id = f"{vocabulary.first_byte_id} + int(conv(substr(hex({character}), 2 * place - 1, 2), 16, 10))"
    byte_ids = f"transform(sequence(1, octet_length({character})), place -> {byte_id})"
    ids = f"""
        flatten(transform(
            filter({best_path}, mark -> mark >= {PIECE_MARK}L),
            mark -> if({piece_id} = {_NO_PIECE}, {byte_ids}, array({piece_id}))
        ))"""
    return lattices.select(*words.columns, expr(ids).alias("ids"))
