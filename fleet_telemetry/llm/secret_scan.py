"""Detect and redact credentials using only DataFrame and SQL functions.

Three regex patterns match well-known secret formats. Any other long token is scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and is flagged if it is far more likely under the first.
Scanning and redaction are row-wise and require no shuffle.
"""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from fleet_telemetry.llm.common import bounded_sample, let, read_table

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_RUN_PATTERN = r"[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Markov states are token characters, numbered from 1. State 0 represents the start of a token or any other character.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_STATE = [
    " ",
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
]
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)
# Words common in source code identifiers, regardless of the language of the surrounding text.
_CODE_WORDS = """access account add array async auth base buffer build by cache callback check child class client close
    column config connection content context count create current data date default delete document element error event
    exception factory field file filter find format from function get group handler header http id index info init input
    instance is item json key length list load local log manager map max message method min model name new node number
    object of on open option output parse path property query read remove request resource response result run server
    service session set size source start state status stream string table test text time to type update url user value
    version view with write""".split()
_PLAIN_WORD_PATTERN = (
    r"(?<![A-Za-z0-9+=])(?:[A-Z]?[a-z]{2,20}|[A-Z]{2,20})(?![A-Za-z0-9])"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition, random strings versus identifiers, in nats."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Sum the log-likelihood ratios of the transitions in ``token``. Positive values suggest it is random."""
        log_ratios = lit(self.log_ratios)
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def _transitions(token: Column) -> Column:
    """Encode each character as a transition index that combines the previous and current states."""
    states = transform(
        array_remove(split(token, ""), ""), lambda char: position(char, lit(_ALPHABET))
    )
    return let(
        states,
        lambda seq: transform(
            seq,
            lambda state, i: coalesce(get(seq, i - 1), lit(0)) * _NUM_STATES + state,
        ),
    )


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.25
) -> RandomnessModel:
    """Fit both first-order Markov models on ``samples`` (``token``, ``is_random``), ignoring rows with nulls.

    Spark counts the transitions, so the driver collects only one count per label and character pair. Each model is
    interpolated with its own character-class model, weighted by ``smoothing``, so an unseen character pair cannot
    dominate the score. If either label is missing, every token scores zero.
    """
    labelled = samples.select("token", "is_random").dropna()
    transitions = labelled.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    if not all(counts.values()):
        return RandomnessModel(np.zeros(_NUM_STATES**2))
    random_log_probs, ordinary_log_probs = (
        np.log(_probabilities(counts[label], smoothing)) for label in (True, False)
    )
    return RandomnessModel(np.round(random_log_probs - ordinary_log_probs, 3))


def _probabilities(counts: Counter, smoothing: float) -> list[float]:
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (src, dst), count in counts.items():
        state_totals[src] += count
        class_totals[_CHAR_CLASS_BY_STATE[src]] += count
        class_pair_counts[_CHAR_CLASS_BY_STATE[src], _CHAR_CLASS_BY_STATE[dst]] += count

    def transition_prob(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_BY_STATE[src]
        dst_class = _CHAR_CLASS_BY_STATE[dst]
        backoff_prob = (
            (class_pair_counts[src_class, dst_class] + 1)
            / (class_totals[src_class] + len(_CHAR_CLASSES) + 1)
            / len(dst_class)
        )
        bigram_prob = (counts[src, dst] + _NUM_STATES * backoff_prob) / (
            state_totals[src] + _NUM_STATES
        )
        return (1 - smoothing) * bigram_prob + smoothing * backoff_prob

    return [
        transition_prob(src, dst)
        for src in range(_NUM_STATES)
        for dst in range(_NUM_STATES)
    ]


def generate_training_samples(
    docs: DataFrame, max_docs: int = 1_000, samples_per_doc: int = 36, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_doc`` synthetic samples of each label from each of up to ``max_docs`` unlabelled texts.

    Ordinary samples use half corpus words and half source code words, formatted as typical identifiers, paths,
    numbers and dates. Random samples are hash digests encoded in common key alphabets.
    """
    words = regexp_extract_all("text", lit(_PLAIN_WORD_PATTERN), 0)
    sample_inputs = (
        bounded_sample(docs.select("doc_id", "text"), max_docs, seed)
        .select(
            xxhash64("text").alias("salt"),
            posexplode(F.array(words, lit(_CODE_WORDS))).alias("at", "words"),
        )
        .withColumn("salt", xxhash64("salt", "at"))
        .selectExpr(
            f"""inline(transform(sequence(1, {samples_per_doc // 2}), turn -> named_struct(
                'turn', turn,
                'draw', string(shiftrightunsigned(xxhash64(salt, turn), 1)),
                'parts', transform(sequence(1, 3), part -> lower(
                    get(words, int(pmod(xxhash64(salt, turn, part), greatest(size(words), 1))))
                ))
            )))"""
        )
        .filter("parts[0] IS NOT NULL")
        .selectExpr(
            "*",
            "array_join(parts, ' ') AS phrase",
            "base64(unhex(sha2(draw, 384))) AS noise",
        )
    )
    ordinary_formats = (
        "replace(phrase, ' ')",
        "replace(phrase, ' ', '_')",
        "replace(initcap(phrase), ' ')",
        "upper(replace(phrase, ' ', '_'))",
        "parts[0] || initcap(parts[1]) || right(draw, 2)",
        "replace(phrase, ' ', '-') || '-' || right(draw, 4)",
        "concat(parts[0], '/', parts[1], '/', right(draw, 4), '/', parts[2], '=', parts[0])",
        "concat_ws('-', left(draw, 4), substr(draw, 5, 4), substr(draw, 9, 4), right(draw, 4))",
        "concat(date_from_unix_date(int(right(draw, 4)) * 3), '/', parts[0], '-', parts[1])",
    )
    random_formats = (
        "left(noise, 32)",
        "left(translate(noise, '+/', '-_'), 32)",
        "left(translate(noise, '+/', ''), 32)",
        "left(regexp_replace(noise, '[^A-Z0-9]', ''), 32)",
        "left(regexp_replace(noise, '[^a-z0-9]', ''), 32)",
        "md5(draw)",
        "upper(md5(draw))",
    )
    token_exprs = (
        f"elt(turn % {len(formats)} + 1, {', '.join(formats)})"
        for formats in (ordinary_formats, random_formats)
    )
    return sample_inputs.selectExpr(
        "stack(2, {}, false, {}, true) AS (token, is_random)".format(*token_exprs)
    )


def secret_spans(
    text: Column,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> Column:
    """Return the secrets in ``text`` as structs of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. Kind ``random`` is a token
    of at least ``min_length`` characters with a log-likelihood ratio of at least ``min_log_ratio`` that is not fully
    covered by a pattern match. Spans are sorted by start, then in ``SECRET_KINDS`` order. Null and empty texts yield
    no spans.
    """
    text = coalesce(text, lit(""))
    pattern_spans = concat(
        _match_spans(
            text,
            0,
            ASSIGNMENT_PATTERN,
            lambda match: length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH,
        ),
        _match_spans(text, 1, ACCESS_KEY_PATTERN, lambda match: lit(True)),
        _match_spans(text, 2, HEX_RUN_PATTERN, lambda match: lit(True)),
    )
    token_pattern = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{min_length},}}+"
    model_spans = _match_spans(
        text,
        3,
        token_pattern,
        lambda match: model.log_likelihood_ratio(match) >= min_log_ratio,
    )

    def drop_covered_spans(spans: Column) -> Column:
        max_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
        return let(
            max_ends,
            lambda ends: F.filter(
                spans, lambda span, i: (span["kind"] < 3) | (span["end"] > ends[i])
            ),
        )

    def with_kind_name(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        let(sort_array(concat(pattern_spans, model_spans)), drop_covered_spans),
        with_kind_name,
    )


def _match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans for matches that satisfy ``predicate``, deriving offsets from cumulative match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match)).alias("start"),
            lit(kind).alias("kind"),
            end.alias("end"),
        )
        return when(predicate(match), struct(*fields))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, _prefix_scan(lengths, lambda acc, x: acc + x), build_span
        )
        return when(exists(matches, predicate), F.filter(spans, isnotnull)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column], block_size: int = 256
) -> Column:
    """Compute running totals or maxima, starting from 0. Works in blocks because each append copies the array."""

    def last_or_zero(array: Column) -> Column:
        return coalesce(try_element_at(array, lit(-1)), lit(0))

    def scan(values: Column) -> Column:
        def append_block(result: Column, start: Column) -> Column:
            block_scan = aggregate(
                F.slice(values, start, block_size),
                F.array(last_or_zero(result)),
                lambda acc, x: array_append(acc, combine(last_or_zero(acc), x)),
            )
            return concat(result, F.slice(block_scan, 2, block_size))

        block_starts = sequence(lit(1), size(values) + 1, lit(block_size))
        return aggregate(block_starts, F.array().cast("array<int>"), append_block)

    return let(numbers, scan)


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each run of overlapping or adjacent ``spans`` with one placeholder. Spans must be sorted by start."""

    def build_redacted_text(spans: Column, max_ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Fixed-width UTF-32 makes slicing cost independent of the offset. The BOM preserves a leading U+FEFF.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            is_run_start = (i == 0) | (span["start"] > max_ends[i])
            return when(
                is_run_start,
                concat(slice_text(max_ends[i], span["start"]), lit(placeholder)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def redact(spans: Column) -> Column:
        max_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
        utf32 = encode(text, "UTF-32")
        redacted = let(
            max_ends,
            lambda ends: let(
                utf32, lambda code_points: build_redacted_text(spans, ends, code_points)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(spans, redact)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or overwrite the ``secrets`` column (see ``secret_spans``). Duplicate rows are preserved."""
    return docs.withColumn("secrets", secret_spans(col("text"), model))


def redact_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Redact the secrets in each row's ``text``. Null texts and texts without secrets are unchanged."""
    return docs.withColumn(
        "text", redact_spans(col("text"), secret_spans(col("text"), model))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all its spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    *pattern_counts, random_count = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    )
    return find_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *pattern_counts,
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        random_count,
    )
