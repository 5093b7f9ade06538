import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from purser.llm.arrays import lengths_to_offsets
from purser.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from purser.llm.edit_search import PassageIndex, find_closest_span
from purser.models.keyed import mix64
from tests.helpers import frame
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    replace_word,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 30)),
    (2, generate_text(102, 200)),
    (3, "Just three words"),
    (4, None),
    (5, " ?! "),
]
BENCHMARK_ITEMS += [
    (None, generate_text(103, 20)),
    BENCHMARK_ITEMS[0],
    (6, BENCHMARK_ITEMS[0][1]),
]


def hashed(numbers):
    return mix64(np.array(numbers, np.uint64) + 1)


def make_benchmark_df(spark, items):
    return frame(spark, "item_id long, text string", items)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=8),
    st.lists(st.integers(0, 2), max_size=15),
)
def test_closest_span_minimizes_edit_distance(passage, text):
    distance, start, end = find_closest_span(np.array(passage), np.array(text))
    assert (
        distance
        == plain.substring_edit_distance(passage, text)
        == plain.substring_edit_distance(passage, text[start:end])
    )


def test_recall_at_max_edit_distance_without_false_positives():
    rng = random.Random(0)

    def sample_words(n):
        return [int(rng.paretovariate(0.3)) % 5000 for _ in range(n)]

    passages = [sample_words(rng.randint(5, 64)) for _ in range(100)]
    texts = []
    for i in range(500):
        edited = list(passages[i % 100])
        for _ in range(len(edited) // 5 if i < 400 else len(edited) // 2):
            position, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            edited[position : position + n_deleted] = sample_words(n_inserted)
        texts.append(
            sample_words(rng.choice([0, 20]))
            + edited
            + sample_words(rng.choice([0, 20]))
        )
    index = PassageIndex(
        list(map(hashed, passages)), edit_share=0.2, recall=0.99, seed=0
    )
    matches = index.search(
        hashed([word for text in texts for word in text]),
        lengths_to_offsets(list(map(len, texts))),
    )

    for row, passage_id, distance, _, _ in matches:
        assert (
            distance
            == plain.substring_edit_distance(passages[passage_id], texts[row])
            <= len(passages[passage_id]) // 5
        )
    injected = [(row, passages[row % 100]) for row in range(500)]
    expected = {
        (row, row % 100)
        for row, passage in injected
        if plain.substring_edit_distance(passage, texts[row]) <= len(passage) // 5
    }
    assert (
        len(expected & {match[:2] for match in matches}) >= 0.99 * len(expected) > 390
    )


def without(words, start, count):
    return words[:start] + words[start + count :]


# Synthetic corruptions: ``n`` edits in one or two contiguous runs, at random position ``pos`` unless the key names another.
CONTIGUOUS_EDITS = {
    "deleted": lambda words, n, pos: without(words, pos, n),
    "deleted in the middle": lambda words, n, pos: without(
        words, (len(words) - n) // 2, n
    ),
    "deleted at the start": lambda words, n, pos: words[n:],
    "deleted at both ends": lambda words, n, pos: words[n // 2 :][: len(words) - n],
    "deleted in both halves": lambda words, n, pos: without(
        without(words, 3 * n, n - n // 2), n, n // 2
    ),
    "inserted": lambda words, n, pos: words[:pos]
    + list(range(5000, 5000 + n))
    + words[pos:],
    "replaced": lambda words, n, pos: words[:pos]
    + list(range(5000, 5000 + n))
    + words[pos + n :],
}


@pytest.mark.parametrize("margin", [0, 12], ids=["whole text", "inside a text"])
@pytest.mark.parametrize("damage", CONTIGUOUS_EDITS)
def test_recall_at_max_edit_distance_with_contiguous_edits(damage, margin):
    rng = random.Random(0)

    def sample_words(n):
        return [rng.randrange(5000) for _ in range(n)]

    passages = [sample_words(n) for n in [*range(5, 65), *[40, 50] * 20]]
    texts = []
    for passage in passages:
        n_edits = len(passage) // 5
        edited = CONTIGUOUS_EDITS[damage](
            passage, n_edits, rng.randint(0, len(passage) - n_edits)
        )
        texts.append(sample_words(margin) + edited + sample_words(margin))
    index = PassageIndex(
        list(map(hashed, passages)), edit_share=0.2, recall=0.99, seed=0
    )
    matches = index.search(
        hashed([word for text in texts for word in text]),
        lengths_to_offsets(list(map(len, texts))),
    )

    expected = {
        (row, row, plain.substring_edit_distance(passages[row], text))
        for row, text in enumerate(texts)
    }
    assert {match[:3] for match in matches} <= expected and len(matches) >= 0.99 * len(
        expected
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_bytes=500)],
    ids=["one block", "several blocks"],
)
def test_finds_leaks_regardless_of_formatting_and_position(spark, docs, rows, search):
    item = BENCHMARK_ITEMS[0][1]
    long_item = BENCHMARK_ITEMS[1][1].split()
    injected_rows = [
        (100, f"{generate_text(1, 10)} {item} {generate_text(2, 10)}"),
        (101, " \N{EM DASH} ".join(item.upper().split())),
        (102, replace_word(replace_word(item, 3), 20, "two more")),
        (103, " ".join(long_item[45:105])),
        (104, f"{generate_text(3, 250_000)} just three, words"),
        (105, " ".join(item.split()[:15])),
        (106, " ".join(item.split()[15:])),
        (107, BENCHMARK_ITEMS[5][1]),
    ]
    results = find_leaks(
        docs.union(documents(spark, injected_rows)),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        search=search,
    ).collect()
    assert len(results) == len(rows) + len(
        injected_rows
    ) and preserves_conflicting_columns(results)
    assert {row.doc_id: row.leaks for row in results if row.leaks} == {
        100: [(1, 0, 30, 0, 10, 40), (6, 0, 30, 0, 10, 40)],
        101: [(1, 0, 30, 0, 0, 30), (6, 0, 30, 0, 0, 30)],
        102: [(1, 0, 30, 3, 0, 31), (6, 0, 30, 3, 0, 31)],
        103: [(2, 50, 50, 0, 5, 55)],
        104: [(3, 0, 3, 0, 250_000, 250_003)],
        107: [(None, 0, 20, 0, 0, 20)],
    }


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(
    spark, docs, rows, no_docs
):
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    input_df = docs.union(
        documents(spark, [(100, BENCHMARK_ITEMS[0][1])])
    ).withColumnRenamed("id", "leaks")
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.schema == input_df.schema and clean_df.count() == len(rows)
    assert (
        drop_contaminated(input_df, make_benchmark_df(spark, [])).count()
        == len(rows) + 1
    )
    assert (
        drop_contaminated(
            input_df, make_benchmark_df(spark, BENCHMARK_ITEMS[3:5])
        ).count()
        == len(rows) + 1
    )
    assert drop_contaminated(no_docs, benchmark_df).count() == 0
