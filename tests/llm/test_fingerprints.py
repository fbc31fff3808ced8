import pytest
from pyspark.sql import functions as F

from hourcast.llm import fingerprints
from hourcast.llm.fingerprints import (
    containment,
    merge,
    resemblance,
    downsample_sketch,
    sketch,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_input_rows_preserved,
    documents,
    prose,
    has_python_operator,
    compute_shingle_hashes,
    has_shuffle,
)


def test_sketch_contains_all_hashes_below_threshold(odd_docs):
    sketched_df = with_fingerprints(odd_docs)
    rows = sketched_df.collect()
    for row in rows:
        hashes = compute_shingle_hashes(row.text, 5)
        expected = sorted({value for value in hashes if value < 2**61})
        smallest_signed = sorted(hashes, key=lambda value: value ^ 2**63)[:1]
        assert row.sketch == expected
        assert row.fingerprint == "".join(
            f"{value:016x}" for value in expected or smallest_signed
        )
    assert_input_rows_preserved(rows, odd_docs, "sketch", "fingerprint")
    assert not has_python_operator(sketched_df) and not has_shuffle(sketched_df)


def test_fingerprints_distinguish_short_texts_and_estimate_long_text_similarity(spark):
    cases = [(f"note {i}", f"memo {i}", 0.0) for i in range(30)]
    cases += [(f"note {i}", f"NOTE  {i}", 1.0) for i in range(30)]
    cases += [
        (None, " ", 1.0),
        ("", "note", 0.0),
        (prose(1, 900), f"{prose(1, 900)} {prose(2, 900)}", 0.5),
    ]
    pairs_df = spark.createDataFrame(cases, "a string, b string, expected double")
    fingerprinted_df = with_fingerprints(
        with_fingerprints(pairs_df, "a").withColumnRenamed("fingerprint", "of_a"), "b"
    )
    for actual, expected in fingerprinted_df.select(
        fingerprints.fingerprint_resemblance("of_a", "fingerprint"), "expected"
    ).collect():
        assert actual == pytest.approx(expected, abs=0.1)


def test_detects_containment_between_texts_of_very_different_lengths(spark):
    passage = prose("passage", 600)
    unrelated = prose("other", 600)
    book = f"{prose('front', 20_000)} {passage} {prose('back', 20_000)}"
    texts_df = spark.createDataFrame(
        [(passage, f"{passage} {unrelated}", unrelated, book, "")]
    )
    sketches_df = texts_df.select(*map(sketch, texts_df.columns)).toDF(
        "passage", "half", "other", "book", "blank"
    )
    scores = sketches_df.select(
        *(
            containment(name, "book").alias(name)
            for name in ("passage", "half", "other", "blank")
        ),
        resemblance("passage", "book").alias("resemblance"),
        resemblance("blank", "blank").alias("blanks"),
    ).first()
    assert (scores.passage, scores.blank, scores.blanks) == (1, None, 1)
    assert scores.half == pytest.approx(0.5, abs=0.12) and scores.other < 0.05
    assert scores.resemblance == pytest.approx(600 / 40_600, rel=0.3)


def test_merges_and_downsamples_sketches(spark):
    text_a, text_b = prose(1, 400), prose(2, 400)
    row = (
        spark.createDataFrame([(text_a, text_b)], "a string, b string")
        .select(
            merge(sketch("a"), sketch("b")),
            downsample_sketch(sketch("a", 1.0), 1 / 8) == sketch("a"),
        )
        .first()
    )
    expected_union = {
        value
        for text in (text_a, text_b)
        for value in compute_shingle_hashes(text, 5)
        if value < 2**61
    }
    assert tuple(row) == (sorted(expected_union), True)


def test_containment_in_collection(spark):
    collection_df = with_fingerprints(
        documents(spark, [prose(1, 400), prose(2, 400), prose(2, 400), None])
    )
    docs_df = with_fingerprints(
        documents(spark, [f"{prose(2, 400)} {prose(1, 400)}", prose(3, 400), None])
    )
    containment_by_id = dict(
        fingerprints.containment_in_collection(docs_df, collection_df).collect()
    )
    assert (
        containment_by_id[0] > 0.95
        and containment_by_id[1] == 0
        and containment_by_id[2] is None
    )


def test_handles_empty_input_and_rejects_invalid_parameters(no_docs):
    assert with_fingerprints(no_docs).select("sketch", "fingerprint").collect() == []
    for invalid_kwargs in ({"fraction": 0}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            sketch(F.lit(""), **invalid_kwargs)
