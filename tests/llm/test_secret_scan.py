"""All credentials in this file are dummy test values."""

import random
import re
import string

import pytest
from pyspark.sql.functions import lit, sha2

from fleet_telemetry.llm.common import read_table
from fleet_telemetry.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    redact_secrets,
    secret_findings,
    train_randomness_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    with_colliding_columns,
)
from tests.support import create_df, get_physical_plan, values

SAMPLE_SCHEMA = "token string, is_random boolean"
HEX_TOKEN = "0f3a9c7e1b5d2468ace01357"
SAMPLE_API_KEY = "q7Zk2Vx9Lm4Tb8Rw1Yc6Np3H"


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            documents(spark, [prose(seed) for seed in range(60)] + [None, ""])
        )
    )


def find_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, model, texts):
    secrets_df = find_secrets(
        with_colliding_columns(documents(spark, texts)), model
    ).select("doc_id", "secrets")
    return [list(map(tuple, spans)) for _, spans in sorted(secrets_df.collect())]


def test_pattern_spans_match_reference_regex_search(spark, model):
    parts = [
        "Token",
        "api_key",
        "PASSWD",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "😀",
        "\n",
        " ",
        HEX_TOKEN,
        HEX_TOKEN[1:],
    ]
    parts += ["AKIA", "A1" * 8, "0" * 24]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(300)]
    texts += [
        *make_edge_case_texts(),
        "token=token : abcdefg",
        "token=12345 token=123456",
        f"é {HEX_TOKEN} " * 3000,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, model, texts)):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng, digits = random.Random(1), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + digits,
        string.ascii_lowercase + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = [
        prose(seed, 5).replace(" ", separator)
        for seed in range(100, 150)
        for separator in ("", "_", "-")
    ]
    identifiers += [
        "getElementByClassName",
        "internationalization",
        "MAX_RETRY_ATTEMPTS",
        "2024-03-01/report-final",
    ]
    identifiers += ["computeMonthlyInterestRate", "wind_turbine_blade_pitch"]
    assert sum(map(bool, collect_secret_spans(spark, model, keys))) >= 0.95 * len(keys)
    assert [
        name
        for name, spans in zip(
            identifiers, collect_secret_spans(spark, model, identifiers)
        )
        if spans
    ] == []


def test_model_only_adds_spans_not_covered_by_patterns(spark, model):
    assert collect_secret_spans(
        spark,
        model,
        [
            f"😀 {SAMPLE_API_KEY}.",
            f"secret={SAMPLE_API_KEY}",
            f"{HEX_TOKEN}-{SAMPLE_API_KEY}",
        ],
    ) == [
        [("random", 2, 26)],
        [("assign", 0, 31)],
        [("hex", 0, 24), ("random", 0, 49)],
    ]


def test_log_likelihood_ratio_reflects_training_labels(spark):
    samples = [("abababab", True), ("aabbaabb", False)] * 50 + [
        (None, True),
        ("x", None),
        ("", False),
    ]
    log_ratio = train_randomness_model(
        create_df(spark, samples, SAMPLE_SCHEMA)
    ).log_likelihood_ratio
    alternating, repeated, empty = (
        spark.range(1)
        .select(*(log_ratio(lit(t)) for t in ("ababab", "aaabbb", "")))
        .first()
    )
    assert alternating > 0 > repeated and empty == 0


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'\ufeff😀 token = "{HEX_TOKEN}" é {SAMPLE_API_KEY}\ufeff!': '\ufeff😀 [REDACTED]" é [REDACTED]\ufeff!',
        f"{HEX_TOKEN}-{SAMPLE_API_KEY}": "[REDACTED]",
        f"é {HEX_TOKEN} " * 3000: "é [REDACTED] " * 3000,
    } | {
        text: text
        for text in make_edge_case_texts(2000)
        if not (text or "").startswith("zz")
    }
    docs = with_colliding_columns(documents(spark, list(cases) * 2))
    redacted_df = redact_secrets(docs, model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        cases.values()
    ) * 2
    assert redacted_df.columns == docs.columns


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained = train_randomness_model(generate_training_samples(documents(spark, [])))
    assert collect_secret_spans(
        spark, untrained, [f"{SAMPLE_API_KEY} {HEX_TOKEN}"]
    ) == [[("hex", 25, 49)]]
    assert collect_secret_spans(spark, untrained, []) == []


def test_job_scans_every_document_without_python_udfs_or_shuffle(spark, fleet):
    findings_df = secret_findings(spark, fleet)
    assert not any(
        operator in get_physical_plan(findings_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    texts = dict(
        read_table(spark, fleet, "documents").select("doc_id", "text").collect()
    )
    rows = findings_df.withColumn("digest", sha2("spans", 256)).collect()
    for row in rows:
        expected = find_pattern_spans(texts[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert (
            row.n_assign + row.n_access + row.n_hex == len(expected)
            and row.base_sha256 == row.digest
        )
    assert len(rows) == len(texts) and any(row.spans for row in rows)
