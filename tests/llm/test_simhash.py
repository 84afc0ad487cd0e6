from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from hearthmart.llm.queries import simhash_groups
from hearthmart.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_spanning_edges,
)
from hearthmart.operators.graphs import find_component_roots
from tests.comparison import rows_of
from tests.llm.corpus import documents, clashing_columns_preserved, generate_text


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_roots(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return find_component_roots(
        len(values), *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= distance)
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one TWO",
        "É é\x0bx y z",
        "a b c d",
        "a b c " * 5,
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (6, texts[6])]
    actual = rows_of(
        compute_fingerprints(documents(spark, rows)), "doc_id", "fingerprint"
    )
    assert [value % 2**64 for _, value in actual] == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 1024), (3, 5), (1, 1024), (4, 1024)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, tile_side):
    rng = Random(distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    seeds = [rng.getrandbits(64) for _ in range(600)]
    neighbours = [flip_bits(seed, 1 + i % 6) for i, seed in enumerate(seeds)]
    fingerprints = sorted(
        {*seeds, *neighbours, *(flip_bits(seeds[0], i % 5) for i in range(400))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = rows_of(
        find_spanning_edges(
            spark.createDataFrame(zip(signed), "fingerprint bigint"),
            distance,
            tile_side,
        )
    )
    endpoints = np.searchsorted(
        np.array(fingerprints, np.uint64), np.array(edges, np.int64).view(np.uint64)
    )
    assert np.array_equal(
        find_component_roots(len(fingerprints), *endpoints.T),
        brute_force_roots(fingerprints, distance),
    )


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    ids, texts = zip(
        *rows_of(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    fingerprints = [fingerprint(text) for text in texts]
    expected = [
        (n, f"{value:016x}", ids[root])
        for n, value, root in zip(ids, fingerprints, brute_force_roots(fingerprints, 3))
    ]
    assert rows_of(simhash_groups(spark, sample_dir)) == expected


def test_keeps_one_row_per_near_duplicate_group(spark, tight_limits):
    text = generate_text(1, 3000)
    duplicates = [(10 + i, text) for i in range(40)] + [
        (None, text),
        (7, f"{text} more"),
    ]
    rows = [
        *duplicates,
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, generate_text(2, 9)),
        (None, generate_text(3, 9)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated) == {7: 1, 1: 1, 3: 2, None: 1}
    assert clashing_columns_preserved(deduplicated)
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("setting", "value"), [("shingle_words", 0), ("max_distance", -1), ("tile_side", 0)]
)
def test_invalid_setting_raises_error_with_setting_name(spark, setting, value):
    with pytest.raises(ValueError, match=setting):
        drop_near_duplicates(documents(spark, []), **{setting: value})
