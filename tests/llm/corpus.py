"""Synthetic test data, shared assertions, and reference implementations of logic used by several operators."""

import random
import re
import string
from collections import Counter

import xxhash

from tests.support.plans import get_query_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba re mi to lu sen kar vi on da pel ist or un ge".split()
_STOPWORDS = "the of and to in is a it".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, length=120):
    """Generate ``length`` words of deterministic synthetic text, split into sentences."""
    rng, sentences = random.Random(seed), []
    while length > 0:
        sentence_length = min(length, rng.randint(4, 14))
        words = [
            (
                rng.choice(_STOPWORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        length -= sentence_length
    return "".join(sentences).strip()


def junk(seed, length=120):
    """Generate low-quality text by applying one of four corruptions to synthetic prose."""
    words = prose(seed, length).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (length // 2)),
        "$$$ ".join(words),
    ]
    return random.Random(seed).choice(variants)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading   and trailing  ",
    "line\r\n \nbreaks \n here ",
    "ÉCOLE İstanbul ΟΔΟΣ ǅ Straße K\u212a e\u0301 \u0301x",
    "no\xa0 break\u2003 em\u3000 wide\u0085 next ▁ bar▁▁ x\x1c y",
    "漢字とかな 한국어 단어 😀👩\u200d👩\u200d👧 \U0001fae8 \ufeff \ufffd",
    "nul\x00 byte \x7f it's WE'LL 12345 3.14 ½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "tie " * 50,
    "x" * 30_000,
    prose("very long", 30_000),
]


def make_document(doc_id, text, source="web"):
    return doc_id, text, "en", source, None if text is None else len(text)


def documents(spark, texts):
    return spark.createDataFrame(
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).coalesce(2)


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def compute_shingle_hashes(text, shingle_size):
    words = tokenize_words(text)
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]


def reference_connected_components(node_ids, edges):
    """Map each node to the smallest ID in its connected component, using label propagation."""
    labels, edges = {node: node for node in node_ids}, list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_input_rows_preserved(output_rows, input_df, *added_columns):
    """Assert that ``output_rows`` match the rows of ``input_df``, ignoring row order and ``added_columns``."""
    passthrough_columns = [
        name for name in input_df.columns if name not in added_columns
    ]
    assert sorted(output_rows[0].__fields__) == sorted(
        [*passthrough_columns, *added_columns]
    )
    expected, actual = (
        Counter(repr([row[name] for name in passthrough_columns]) for row in rows)
        for rows in (input_df.collect(), output_rows)
    )
    assert actual == expected


def has_python_operator(df):
    return bool(re.search("Python|Pandas|Arrow", get_query_plan(df)))


def has_shuffle(df):
    return "Exchange" in get_query_plan(df)
