import numpy as np
import pyarrow as pa
import pytest

from purser.llm.flat_trees import Booster
from purser.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from purser.llm.text_statistics import statistics_matrix, text_statistics
from tests.helpers import frame
from tests.llm.corpus import documents, preserves_conflicting_columns, generate_text

# Deliberate corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: " | ".join(text.split()),
    lambda text: (text[:40] + "\n") * 12,
]
TEXTS = [generate_text(doc_id, 30 + doc_id % 90) for doc_id in range(600)]
TEXTS = [
    TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text
    for doc_id, text in enumerate(TEXTS)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
    (1, 1),
    (None, 0),
    (2, None),
    (3, 7),
    (9999, 0),
]


def fit(spark, labels=LABELS, n_partitions=3, **fit_kwargs):
    docs = documents(spark, [*enumerate(TEXTS), (0, TEXTS[0])]).repartition(
        n_partitions
    )
    return fit_quality_model(
        docs, frame(spark, "doc_id long, quality int", labels), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, max_training_rows=300)


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = pa.array(["", "to be\nto be\nOR 12!", " \n", "other words"])
    actual = {name: values[1] for name, values in text_statistics(texts).items()}
    expected = {
        "bytes": 18,
        "words": 6,
        "lines": 3,
        "upper_case": 2 / 18,
        "digits": 2 / 18,
        "longest_word": 3,
    }
    expected |= {"repeated_1_grams": 2 / 6, "top_2_gram": 2 / 5}
    expected |= {"repeated_lines": 1 / 3, "lines_ending_sentence": 1 / 3}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not statistics_matrix(texts)[0].any()
    assert np.array_equal(
        statistics_matrix(texts),
        np.vstack([statistics_matrix(texts[i : i + 1]) for i in range(4)]),
    )


def test_flat_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((1500, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = Booster().fit(features[:1000], labels[:1000].astype(float))
    assert np.mean((trees.predict(features[1000:]) >= 0.5) == labels[1000:]) > 0.96

    def traverse(tree, row, node=0):
        if node >= trees.features.shape[1]:
            return trees.leaves[tree, node - trees.features.shape[1]]
        return traverse(
            tree,
            row,
            2 * node
            + 1
            + (row[trees.features[tree, node]] > trees.thresholds[tree, node]),
        )

    margins = np.array(
        [
            trees.base + sum(traverse(tree, row) for tree in range(len(trees.leaves)))
            for row in features[:50]
        ]
    )
    assert trees.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_drops_low_quality_holdout_documents(spark, model):
    holdout_df = documents(spark, list(enumerate(TEXTS))[400:])
    filtered_df = drop_low_quality(holdout_df.withColumnRenamed("id", "score"), model)
    assert filtered_df.columns == holdout_df.withColumnRenamed("id", "score").columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(400, 600) if doc_id % 4
    }


def test_sampling_is_independent_of_partitioning_and_model_round_trips(
    spark, model, tmp_path
):
    save_quality_model(
        spark,
        fit(spark, LABELS[::-1], 5, max_training_rows=300),
        str(tmp_path / "model"),
    )
    loaded_model = load_quality_model(spark, str(tmp_path / "model"))
    features = statistics_matrix(pa.array(TEXTS))
    assert np.array_equal(loaded_model.predict(features), model.predict(features))


def test_scores_all_edge_case_rows(docs, rows, no_docs, model):
    scored = score_quality(docs, model).collect()
    assert (
        len(scored) == len(rows)
        and preserves_conflicting_columns(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert score_quality(no_docs, model).collect() == []


def test_fit_handles_no_labels_or_single_class(spark):
    features = statistics_matrix(pa.array(TEXTS[:5]))
    assert set(fit(spark, []).predict(features)) == {0.5}
    assert (Booster().fit(features, np.zeros(5)).predict(features) < 0.1).all()
