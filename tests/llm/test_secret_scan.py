"""Test secret detection and redaction. All keys, tokens and passwords in this file are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from hourcast.llm.randomness import RandomnessModel, build_labelled_samples
from hourcast.llm.secret_scan import describe, find_secrets, redact
from tests.llm.corpus import (
    assert_input_rows_preserved,
    documents,
    prose,
    has_python_operator,
    has_shuffle,
    tokenize_words,
)

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"token Token PASSWORD passwd api_key ApiKey secret to\u212aen = : \" ' abc abcdef 😀 é \ufeff AKIA".split(),
    *(
        " ",
        " ",
        "\n",
        "AKIAEXAMPLE0EXAMPLE",
        "Q7",
        "0123456789ab",
        "deadbeef" * 3,
        "token=token = abcdefgh",
    ),
]


def find_rule_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def redact_spans(text, spans):
    segments, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return text and "[REDACTED]".join([*segments, text[max_end:]])


def random_key(rng):
    alphabet = rng.choice(
        [
            string.ascii_letters,
            string.ascii_letters + "+/",
            string.ascii_uppercase,
            "abcdef",
        ]
    )
    return "".join(rng.choices(alphabet + string.digits, k=rng.randint(20, 48)))


@pytest.fixture(scope="module")
def model(spark):
    return RandomnessModel.fit(
        build_labelled_samples(documents(spark, map(prose, range(300))))
    )


def test_rules_and_redaction_match_reference_implementation(spark, model):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += ["token = abcdef1 é " * 3000, None]
    scanned_df = find_secrets(documents(spark, texts), model)
    rows = scanned_df.withColumns(
        {"clean": redact("text", F.col("secrets")), "listed": describe("secrets")}
    ).collect()
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == find_rule_spans(row.text)
        assert row.clean == redact_spans(row.text, row.secrets)
        assert row.listed == ",".join(":".join(map(str, span)) for span in row.secrets)
    assert {span.kind for row in rows for span in row.secrets} == {*RULES, "random"}


def test_detects_bare_random_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    keys = [random_key(rng) for _ in range(400)]
    words = [word for word in tokenize_words(prose("unseen", 4000)) if word.isalpha()]
    naming_styles = [
        "".join,
        "_".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    identifiers = [rng.choice(naming_styles)(rng.sample(words, 5)) for _ in range(600)]
    identifiers += [
        "internationalization",
        "AbstractSingletonFactoryBean",
        "read_timeout_seconds",
        "1234567890123456",
    ]
    rows = find_secrets(
        documents(spark, [f"😀 see {token} here" for token in keys + identifiers]),
        model,
    ).collect()
    spans_by_id = {
        row.doc_id: [span[1:] for span in row.secrets if span.kind == "random"]
        for row in rows
    }
    assert sum(
        spans_by_id[doc_id] == [(6, 6 + len(key))] for doc_id, key in enumerate(keys)
    ) >= 0.97 * len(keys)
    assert [
        token
        for doc_id, token in enumerate(identifiers, len(keys))
        if spans_by_id[doc_id]
    ] == []


def test_randomness_scores_reflect_training_labels(spark):
    rows = [
        ("abab" * 50, True),
        ("aabb" * 50, False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    samples_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    two_class_model = RandomnessModel.fit(samples_df)
    single_class_model = RandomnessModel.fit(samples_df.filter("is_random"))
    score_columns = [
        fitted_model.score(F.lit(text))
        for fitted_model in (two_class_model, single_class_model)
        for text in ("ababab", "aaabbb")
    ]
    alternating_score, repeated_score, *single_class_scores = (
        spark.range(1).select(*score_columns).first()
    )
    assert alternating_score > 0 > repeated_score and single_class_scores == [0, 0]


def test_samples_are_bounded_and_spread_evenly_across_text(spark):
    text = " ".join(letter * 3 for letter in string.ascii_lowercase for _ in range(100))
    samples = (
        build_labelled_samples(documents(spark, [text] * 5), sample_words=13)
        .filter("NOT is_random")
        .collect()
    )
    assert sorted(row.sample[0].lower() for row in samples) == list(
        string.ascii_lowercase[::2]
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scanned_df = find_secrets(
        odd_docs, RandomnessModel.fit(build_labelled_samples(odd_docs))
    )
    rows = scanned_df.collect()
    assert_input_rows_preserved(rows, odd_docs, "secrets")
    assert [row.text[:20] for row in rows if row.secrets] == []
    assert not has_python_operator(scanned_df) and not has_shuffle(scanned_df)
    assert (
        find_secrets(no_docs, RandomnessModel.fit(build_labelled_samples(no_docs)))
        .select("secrets")
        .collect()
        == []
    )
