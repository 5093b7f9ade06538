import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm import repeated_spans
from purser.llm.factors import ReferenceBlock
from purser.llm.repeated_spans import remove_repeated_spans
from purser.llm.rows import checkpoint_and_clean_shuffles
from purser.llm.texts import TokenizedTexts
from tests.llm import plain
from tests.llm.corpus import documents, preserves_conflicting_columns


def assert_span_removal_matches_reference(results, rows, window):
    expected = dict(zip(rows, plain.deduplicate_spans(rows, window)))
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        words, expected_words = plain.words(row.text), expected[row.doc_id, row.text]
        removed = {pos for start, end in row.spans for pos in range(start, end)}
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert (
            plain.words(row.kept_text)
            == expected_words
            == [word for pos, word in enumerate(words) if pos not in removed]
        )
        assert bool(row.source_ids) == bool(removed)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", max_size=40).map(" ".join)),
        max_size=6,
    ),
    st.integers(2, 6),
)
def test_factors_match_their_sources_and_cover_all_duplicate_windows(rows, window):
    tokenized = TokenizedTexts.of(pa.array([text for _, text in rows], pa.string()))
    ids = np.array([row[0] for row in rows], int)
    block = ReferenceBlock(
        tokenized.hashes(),
        tokenized.bounds,
        ids,
        tokenized.window_starts(window),
        window,
    )
    all_words, covered = [word for _, text in rows for word in text.split()], set()
    for start, length, source in block.factors().T:
        assert (
            length >= window
            and all_words[start : start + length] == all_words[source : source + length]
        )
        assert ids[block.passage[source]] < ids[block.passage[start]]
        covered |= set(range(start, start + length))
    expected_words = [
        word
        for doc_words in plain.deduplicate_spans(rows, window)
        for word in doc_words
    ]
    assert [
        word for pos, word in enumerate(all_words) if pos not in covered
    ] == expected_words


def test_span_removal_handles_edge_case_rows(docs, rows):
    results = remove_repeated_spans(docs).collect()
    assert_span_removal_matches_reference(results, rows, 13)
    assert preserves_conflicting_columns(results)


def test_span_removal_preserves_whitespace_and_reports_source_ids(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, " x\ny  a b\tc d e\n\nz "),
        (4, "q a b c "),
    ]
    results = {
        row.doc_id: row
        for row in remove_repeated_spans(documents(spark, rows), window=3).collect()
    }
    assert (results[3].kept_text, results[3].spans, results[3].source_ids) == (
        " x\ny  z ",
        [(2, 7)],
        [1, 2],
    )
    assert (results[4].kept_text, results[2].kept_text) == ("q ", "c d e f")


@pytest.mark.parametrize(
    "max_passages", [10_000, 3], ids=["blocks across batches", "crowded anchors"]
)
def test_span_removal_with_small_vocabulary_and_frequent_passage(
    spark, monkeypatch, max_passages
):
    monkeypatch.setattr(repeated_spans, "MAX_ANCHOR_PASSAGES", max_passages)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abc", k=40)) + " p q r s t u v w x" * (i % 3 == 0)
        for i in range(90)
    ]
    rows = list(zip(rng.sample(range(1000), 90), texts))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        results = remove_repeated_spans(documents(spark, rows), window=8).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_span_removal_matches_reference(results, rows, 8)


def test_span_removal_handles_empty_table_and_null_text(spark, no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
    assert remove_repeated_spans(documents(spark, [(1, None)])).select(
        "n_words", "kept_text"
    ).collect() == [(0, "")]


def test_checkpoint_removes_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    shuffled_df = (
        spark.range(1000).repartition("id").selectExpr("id % 10 AS digit").distinct()
    )
    checkpointed_df = checkpoint_and_clean_shuffles(shuffled_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files and checkpointed_df.count() == 10
