from collections import Counter
from itertools import accumulate

import pytest

from hearthmart.llm.mixing import plan_mix
from hearthmart.llm.queries import assign_cyclic_weights
from tests.comparison import rows_of
from tests.llm.corpus import (
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)


def corpus(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )


def test_caps_and_redistributes_targets_and_preserves_proportions_in_every_prefix(
    spark,
):
    doc_counts = {"a": 10, "b": 50, "c": 700, None: 240}
    rows = [
        (1000 * n + i, generate_text(i, 10), source)
        for n, source in enumerate(doc_counts)
        for i in range(doc_counts[source])
    ]
    docs = corpus(spark, rows)
    weights = assign_cyclic_weights(docs)
    assert dict(rows_of(weights)) == {"a": 5, "b": 2, "c": 1, None: 5}
    mix = plan_mix(docs, weights)
    # Sources a and b are capped at 300 and 1,500 of the 10,000 words. The remaining 8,200 are split 1:5.
    targets = {"a": 300, "b": 1500, "c": 8200 / 6, None: 8200 * 5 / 6}
    usage = mix.usage().collect()
    sampled_tokens = Counter()
    for row in usage:
        sampled_tokens[row.source] += row.taken
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
    assert len(usage) == 1000
    assert sampled_tokens == {
        source: round(target) for source, target in targets.items()
    }

    mixed = mix.arrange(docs).collect()
    running_totals = Counter()
    assert [row.token_offset for row in mixed] == [
        0,
        *accumulate(row.n_tokens for row in mixed),
    ][:-1]
    for row in mixed:
        assert row.text == generate_text(row.doc_id % 1000, row.n_tokens)
        running_totals[row.source] += row.n_tokens
        assert (
            abs(
                running_totals[row.source]
                - running_totals.total() * targets[row.source] / 10_000
            )
            <= 30
        )
    assert running_totals == sampled_tokens and clashing_columns_preserved(mixed)
    assert rows_of(plan_mix(docs.repartition(5), weights).schedule.rows) == rows_of(
        mix.schedule.rows
    )
    assert rows_of(plan_mix(docs, weights, seed=1).schedule.rows) != rows_of(
        mix.schedule.rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "a"),
        (None, "x y z", "a"),
        (3, "p q", "a"),
        (3, "p q", "a"),
        (4, "u", "b"),
    ]
    docs = corpus(spark, [*rows, (5, "w " * 300_000, "c")])
    weights = spark.createDataFrame(
        [("a", 1.0), ("c", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights, share=0.5, max_epochs=2)
    expected_usage = [
        (None, 2, 4),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 4),
        (4, 1, 0),
        (5, 300_000, 149_994),
    ]
    assert rows_of(mix.usage(), "doc_id", "size", "taken") == expected_usage
    lengths = Counter(
        (row.doc_id, len(row.text)) for row in mix.arrange(docs).collect()
    )
    assert lengths == {(None, 5): 2, (3, 3): 2, (5, 2 * 149_994 - 1): 1}
    empty_docs = corpus(spark, [])
    assert plan_mix(empty_docs, weights).usage().collect() == []
