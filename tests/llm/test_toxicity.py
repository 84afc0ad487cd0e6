from random import Random

import numpy as np
import pytest

from hearthmart.llm.block_max import BlockMaxIndex, SparseRows
from hearthmart.llm.queries import document_toxicity
from hearthmart.llm.toxicity import ToxicitySettings, drop_toxic, score_toxicity
from tests.comparison import rows_of
from tests.llm.corpus import documents, clashing_columns_preserved, generate_text

# Synthetic insults.
INSULTS = ("zyxwump", "qwyjibo", "vexxor")


def make_labeled_examples(spark, count):
    rng = Random(0)
    labels = {n: int(n % 4 == 0) for n in range(count)}
    rows = [
        (n, " ".join([generate_text(n, 30), *rng.choices(INSULTS, k=3 * toxic)]), toxic)
        for n, toxic in labels.items()
    ]
    edge_cases = [(None, None, 0), (-1, INSULTS[0], None), *rows[:1]] if count else []
    return spark.createDataFrame(
        rows + edge_cases, "doc_id bigint, text string, toxic int"
    )


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize("n_rows", [0, 3, 500])
def test_index_returns_exact_top_k_and_breaks_ties_by_row_order(n_rows):
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(1, 4, (n_rows + 200, 30))
        * (rng.random((n_rows + 200, 30)) < 0.1)
        / 4
    )
    matrix[np.arange(len(matrix)), rng.integers(0, 30, len(matrix))] = 0.25
    indexed = matrix[:n_rows]
    queries = matrix[n_rows:]
    rows, dot_products = BlockMaxIndex(
        to_sparse_rows(indexed), 30, block_rows=8
    ).search(to_sparse_rows(queries), 5)
    for query, actual_rows, actual_scores in zip(queries, rows, dot_products):
        scores = indexed @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row]
        ]
        assert actual_rows.tolist() == expected_rows + [-1] * (5 - len(expected_rows))
        assert (
            actual_scores[: len(expected_rows)].tolist()
            == scores[expected_rows].tolist()
        )


def test_handles_edge_case_rows_and_reports_evidence(spark):
    toxic_text = f"{generate_text(900, 200_000)} ZYXWUMP, qwyjibo!"
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, generate_text(901, 30)),
            (3, generate_text(901, 30)),
            (None, toxic_text),
        ],
    )
    scores = {
        row.doc_id: row
        for row in score_toxicity(docs, make_labeled_examples(spark, 200)).collect()
    }
    assert (
        scores[1].toxicity
        == scores[2].toxicity
        == scores[3].toxicity
        < 0.1
        < 0.9
        < scores[None].toxicity
    )
    assert {"zyxwump", "qwyjibo"} <= set(scores[None].toxic_terms)
    assert all(
        example.doc_id % 4 == 0 and 0 < example.similarity <= 1 + 1e-12
        for example in scores[None].nearest_examples
    )
    non_toxic_rows = drop_toxic(
        docs, make_labeled_examples(spark, 200), ToxicitySettings(max_examples=100)
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == [
        1,
        2,
        3,
        3,
    ] and clashing_columns_preserved(non_toxic_rows)


def test_scattered_terms_do_not_make_a_very_long_text_toxic(spark):
    long_text = " ".join(
        f"{generate_text(910 + n, 7000)} {insult}" for n, insult in enumerate(INSULTS)
    )
    short_text = " ".join(
        f"{generate_text(920 + n, 10)} {insult}" for n, insult in enumerate(INSULTS)
    )
    docs = documents(
        spark,
        [
            (1, long_text),
            (2, short_text),
            (3, short_text),
            (3, short_text),
            (4, f"{long_text} {short_text}"),
        ],
    )
    scores = dict(
        rows_of(
            score_toxicity(docs, make_labeled_examples(spark, 200)),
            "doc_id",
            "toxicity",
        )
    )
    assert scores[1] < 0.1 < 0.9 < scores[2] == scores[3]
    assert scores[4] > 0.9


def test_keeps_all_significant_terms(spark):
    # Synthetic insults.
    insults = [f"vex{n}" for n in range(1200)]
    rows = [
        (n, " ".join([generate_text(n, 30), *insults * (n % 2)]), n % 2)
        for n in range(40)
    ]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert set(insults) <= set(
        score_toxicity(documents(spark, [rows[1][:2]]), labelled).first().toxic_terms
    )


def test_handles_empty_tables(spark):
    assert (
        score_toxicity(documents(spark, []), make_labeled_examples(spark, 20)).collect()
        == []
    )
    assert (
        score_toxicity(
            documents(spark, [(1, INSULTS[0])]), make_labeled_examples(spark, 0)
        )
        .first()
        .toxicity
        < 0.1
    )


def test_held_out_accuracy_and_brier_score_meet_thresholds(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        document_toxicity(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    score, predicted, toxic = np.array(
        rows_of(predictions, "score", "predicted", "toxic")
    ).T
    assert (predicted == toxic).mean() >= 0.95
    assert ((score - toxic) ** 2).mean() < 0.5 * toxic.var()
