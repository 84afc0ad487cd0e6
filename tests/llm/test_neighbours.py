import numpy as np
import pyarrow as pa
import pytest
from duckdb import connect

from hearthmart.llm.neighbours import (
    _quantise,
    _compute_candidate_mask,
    find_nearest_by_inner_product,
)
from hearthmart.llm.queries import EMBEDDING_NEIGHBOURS_SQL, embedding_neighbours
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpus import with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def test_tiled_search_is_exact_with_duplicate_and_mixed_scale_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(600, 16)) * 10 ** rng.uniform(-2, 1, (600, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0] * 50
    vectors[1::30] = vectors[0] + rng.normal(size=(20, 16)).astype(np.float32) / 1e4
    embeddings = table(spark, list(enumerate(vectors.tolist())))
    actual = find_nearest_by_inner_product(
        embeddings.filter("vec_id % 5 = 0"), embeddings, 7, block_values=16 * 70
    )
    expected = []
    for query_id in range(0, 600, 5):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert rows_of(actual) == expected


def test_bounds_prune_nearly_all_candidate_pairs():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    queries, candidates = (
        _quantise(pa.table({"id": range(n), "vector": list(vectors[:n])}), 64)
        for n in (50, 2000)
    )
    assert _compute_candidate_mask(queries, candidates, 10).mean() < 0.02


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (2, None),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [np.nan, 1.0]),
        (7, [np.inf]),
        (None, [1.0]),
    ]
    embeddings = table(
        spark,
        [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (8, [3.0]),
            (9, [5.0, 0.0]),
            (9, [-1.0, 0.0]),
            *invalid_rows,
        ],
    )
    actual = find_nearest_by_inner_product(embeddings.filter("vec_id < 8"), embeddings)
    assert rows_of(actual) == [(1, 1, 8, 3.0), (1, 2, 9, -1.0)]
    assert find_nearest_by_inner_product(embeddings, table(spark, [])).collect() == []
    assert find_nearest_by_inner_product(table(spark, []), embeddings).collect() == []
    with pytest.raises(ValueError):
        find_nearest_by_inner_product(embeddings, embeddings, 0)


def test_query_matches_reference_sql(spark, sample_dir):
    with connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create("embeddings")
        assert_same_table(
            embedding_neighbours(spark, sample_dir),
            pa.table(connection.sql(EMBEDDING_NEIGHBOURS_SQL)),
        )
