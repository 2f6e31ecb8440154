"""Language identification with a byte-level GRU whose per-position predictions are mean-pooled over each text.

Each text is processed in full, as consecutive windows that are batched to keep the computation vectorized. The
model takes a few kilobytes per hidden unit and is serialized with the tasks, so inference needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    substring,
)

from fleet_telemetry.functions.sql import unique_column_name
from fleet_telemetry.llm.byte_gru import PAD, ByteGru, fit
from fleet_telemetry.llm.common import (
    bounded_sample,
    fold,
    concat_slices,
    map_slices,
    apply_text_udf,
    read_table,
    uniform,
    utf8,
    with_struct_fields,
)

UNDETERMINED = "und"

_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its label names. ``network`` is None when ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteGru | None
    window: int

    def _can_judge(self, text: bytes) -> bool:
        return bool(self.languages) and any(
            map(str.isalpha, text.decode(errors="replace"))
        )

    def _probabilities(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            yield batch_slice, self.network.probabilities(windows[batch_slice])

    def identify(self, batch: pa.Array) -> pa.Array:
        """Return, for each text, the language with the highest mean per-byte probability and that probability."""
        return concat_slices(
            map_slices(self._identify_slice, pc.binary_length(batch), batch)
        )

    def _identify_slice(self, rows: pa.Array) -> pa.Array:
        texts = [text if self._can_judge(text) else b"" for text in rows.to_pylist()]
        windows, text_indices = _split_into_windows(texts, self.window)
        totals = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_slice, probabilities in self._probabilities(windows):
            np.add.at(
                totals[:, 1:], text_indices[batch_slice], probabilities.sum(axis=0).T
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            totals.argmax(axis=1)
        )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def spans(self, text: bytes) -> list[tuple[int, int, str]]:
        """Return ``(start, end, language)`` for each run of bytes with the same predicted language."""
        if not self._can_judge(text):
            return []
        batches = self._probabilities(_split_into_windows([text], self.window)[0])
        labels = np.concatenate(
            [probabilities.argmax(axis=1).T.ravel() for _, probabilities in batches]
        )[: len(text)]
        char_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        boundaries = char_starts[1:][np.diff(labels[char_starts]) != 0].tolist()
        return [
            (start, end, self.languages[labels[start]])
            for start, end in pairwise([0, *boundaries, len(text)])
        ]


def _split_into_windows(
    texts: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts into padded rows of ``window`` bytes; return the rows and each row's text index."""
    counts = [-(-len(text) // window) for text in texts]
    padded = b"".join(
        text.lower().ljust(count * window, bytes([PAD]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, window), np.repeat(
        np.arange(len(texts)), counts
    )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    excerpt_chars: int = 1_024,
    window: int = 96,
    units: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_rows`` rows, stratified equally by language.

    Each sampled text contributes ``excerpt_chars`` characters from a hash-derived offset, so driver memory is
    bounded by ``max_rows * excerpt_chars``. Rows with a null language or no letters are ignored. Increase ``units``
    and ``steps`` as the number of languages grows. The result does not depend on partitioning.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    start = 1 + uniform(seed + 1, "doc_id") * greatest(
        length("text") - excerpt_chars + 1, lit(0)
    )
    excerpts = labelled.withColumn(
        "text", substring("text", start.cast("int"), excerpt_chars)
    )
    sample = (
        bounded_sample(excerpts, max_rows, seed, balance="lang")
        .select("lang", "text")
        .collect()
    )
    examples = sorted(
        (lang, text.encode())
        for lang, text in sample
        if any(map(str.isalpha, text or ""))
    )
    if not examples:
        return LanguageModel((), None, window)
    languages, labels = np.unique(
        np.array([lang for lang, _ in examples], object), return_inverse=True
    )
    windows, text_indices = _split_into_windows([text for _, text in examples], window)
    return LanguageModel(
        tuple(languages), fit(windows, labels[text_indices], units, steps, seed), window
    )


def _predict_language(model: LanguageModel) -> Column:
    # Marked non-deterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return arrow_udf(
        model.identify, "struct<lang_pred: string, score: double>"
    ).asNondeterministic()(utf8("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row, based only on the row's full ``text``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language name. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(model))


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, each text's single-language spans as UTF-8 byte offsets. ``und`` texts have no spans."""
    spans = apply_text_udf(
        model.spans, "array<struct<start: int, end: int, lang: string>>", "text"
    )
    return docs.withColumn("lang_spans", spans)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, filling null ``lang`` with the prediction."""
    pred_col = unique_column_name(docs, "identified")
    language = col(pred_col)["lang_pred"]
    score = col(pred_col)["score"]
    filtered = docs.withColumn(pred_col, _predict_language(model)).filter(
        (language != UNDETERMINED) & (score >= min_score)
    )
    return filtered.withColumn("lang", coalesce("lang", language)).drop(pred_col)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
