"""Small synthetic corpora for the tests."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th the ing er an on re ed wh sh ly".split(),
    "de": "sch ung ich keit pf ü ä tz ge ein zu".split(),
    "fr": "eau oi é è que aux ment ç ier elle ou".split(),
}
# Every column name that operators add or use internally, passed in as extra columns to test for name collisions.
COLLIDING_COLUMNS = """score predicted fields lookup_key sampling_rate _salt _salts _key_hash host path rule verdict fingerprint
    near_other ids round_trip text_key rare_words word key secrets payload content original n_words kept strictness
    stratum component keeper stays n own_fingerprint row lang_pred identified size copies chance node
    target quality""".split()


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_texts(long_text_words: int = 60_000) -> list:
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "One two THREE",
        "12 34 !!",
        "É\u00a0é\u2003İ \x1c \x85 😀 \x00 日本語",
        "\ufeffline\r\nline\r\n\nline\r\nline\n \n \n",
        "a b " * 30,
        "z" * 100_000,
        prose(1, long_text_words),
    ]


def documents(spark, texts, ids=None, langs=None, sources=None):
    num_docs = len(texts)
    columns = (
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    )
    return create_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in zip(*columns)],
        DOCUMENT_SCHEMA,
    )


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*COLLIDING_COLUMNS, "a.b"])
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
