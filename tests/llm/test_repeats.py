import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from hearthmart.llm.queries import repeated_bytes
from hearthmart.llm.repeats import RepeatSearchSettings, remove_repeats
from tests.comparison import rows_of
from tests.llm.corpus import documents, clashing_columns_preserved, generate_text


def brute_force_deduplicate(rows, length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + length])
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, search):
    result = remove_repeats(documents(spark, rows), search).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), hash(bytes(row.kept)))
        for row in result
    )
    assert actual == Counter(
        (doc_id, spans, hash(kept_bytes))
        for doc_id, spans, kept_bytes in brute_force_deduplicate(rows, search.length)
    )
    assert clashing_columns_preserved(result)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchSettings(12, 5, memory_bytes=40_000),
        RepeatSearchSettings(12, 3, shard_bytes=1500),
    ],
    ids=["queues on disk", "hot anchors"],
)
def test_removes_dense_overlapping_repeats(spark, search):
    rng = Random(0)
    rows = [
        (n, "".join(rng.choices("abé", [5, 5, 1], k=rng.randint(0, 90))))
        for n in range(40)
    ]
    rows += [
        (100 + n, f"{generate_text(n, 2)}a frequent passage{generate_text(50 + n, 2)}")
        for n in range(150)
    ]
    assert_matches_brute_force(spark, [*rows, *rows[-20:]], search)


def test_handles_edge_case_rows_and_minimum_length_boundary(spark):
    long_text = generate_text(1, 40_000)
    random_text = "".join(Random(2).choices("ABCDEFGH", k=1000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, long_text[58_000:63_000]),
        (4, f"<{random_text[:200]}>"),
        (4, f"[{random_text[:200]}]"),
        (5, f"<{random_text[300:499]}>"),
        (6, f"[{random_text[300:499]}]"),
        (7, "x" * 200),
        (8, "y" * 201),
        (9, "ab " * 30_000),
        (10, random_text[600:900]),
        (10, random_text[600:900]),
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchSettings())
    assert remove_repeats(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = rows_of(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_deduplicate(rows, 200)
    ]
    assert (
        rows_of(
            repeated_bytes(spark, sample_dir),
            "doc_id",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
