import re
from collections import Counter
from math import log
from random import Random

import pytest

from hearthmart.llm.decontamination import (
    HammingBlocks,
    _with_simhash,
    find_leaks,
    flag_contaminated,
)
from tests.comparison import rows_of
from tests.llm.corpus import documents, clashing_columns_preserved, generate_text


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_finds_items_of_any_length_at_any_offset(spark):
    items = [
        generate_text(size, size)
        for size in (5, 6, 9, 14, 17, 23, 33, 47, 59, 65, 66, 300)
    ]
    rows = [
        (
            100 * item_id + offset,
            f"{generate_text(5000 + offset, offset)} {item.upper().replace(' ', ', ')} {generate_text(7, offset % 2 * 9)}",
        )
        for item_id, item in enumerate(items)
        for offset in range(17)
    ]
    partial_copies = [
        (-1 - item_id, f"{generate_text(8, 50)} {item[: len(item) // 2]}")
        for item_id, item in enumerate(items)
    ]
    leaks = find_leaks(documents(spark, rows + partial_copies), benchmark(spark, items))
    actual = rows_of(leaks, "doc_id", "item_id", "word", "similarity")
    assert actual == [(doc_id, doc_id // 100, doc_id % 100, 1.0) for doc_id, _ in rows]


def test_edited_copies_have_exact_weighted_jaccard_similarity(spark):
    preamble = generate_text(1, 12)
    items = [f"{preamble} {generate_text(10 + n, 90)}" for n in range(12)]
    edited = [
        " ".join(
            "changed" if i == 8 * n else word for i, word in enumerate(item.split())
        )
        for n, item in enumerate(items)
    ]
    rows = [
        (n, f"{generate_text(70 + n, 30)} {text} {generate_text(90 + n, 30)}")
        for n, text in enumerate(edited)
    ]
    doc_freq = Counter(shingle for item in items for shingle in shingles(item))

    def sum_tfidf(counts):
        return sum(
            n * int(1000 * log(1 + len(items) / max(doc_freq[shingle], 1)))
            for shingle, n in counts.items()
        )

    expected = [
        sum_tfidf(shingles(a) & shingles(b)) / sum_tfidf(shingles(a) | shingles(b))
        for a, b in zip(items, edited)
    ]
    leaks = find_leaks(
        documents(spark, [*rows, (99, f"{preamble} {generate_text(3, 200)}")]),
        benchmark(spark, items),
    )
    actual = rows_of(leaks, "doc_id", "item_id", "similarity")
    assert actual == [(n, n, pytest.approx(s)) for n, s in enumerate(expected)]


def reference_best_passages(rows, items, threshold):
    benchmark_shingles = [shingles(item) for item in items]
    doc_freq = Counter(shingle for counts in benchmark_shingles for shingle in counts)

    def sum_tfidf(counts):
        return sum(
            n * int(1000 * log(1 + len(items) / max(doc_freq[shingle], 1)))
            for shingle, n in counts.items()
        )

    for doc_id, text in rows:
        words, doc_shingles = text.split(), shingles(text)
        for item_id, item_shingles in enumerate(benchmark_shingles):
            if item_shingles & doc_shingles:
                size = item_shingles.total() + 4
                passages = [
                    shingles(" ".join(words[i : i + size]))
                    for i in range(len(words) - size + 1)
                ]
                scores = [
                    sum_tfidf(item_shingles & passage)
                    / sum_tfidf(item_shingles | passage)
                    for passage in passages
                ]
                if max(scores) >= threshold:
                    yield doc_id, item_id, scores.index(max(scores)), pytest.approx(
                        max(scores)
                    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_leaks_in_edited_copies_match_brute_force(spark, threshold):
    items = [generate_text(size, size) for size in range(15, 60, 4)]
    items += [f"{generate_text(1, 25)} {generate_text(n, 12)}" for n in (2, 3, 4)] + [
        " ".join([generate_text(5, 6)] * 7)
    ]
    # Synthetic corrupted copies: replace, insert or delete a word, or swap the head and tail.
    copies = [
        " ".join(edited)
        for words in map(str.split, items)
        for head, tail in ((words[:i], words[i:]) for i in range(0, len(words), 3))
        for edited in (
            [*head, "changed", *tail[1:]],
            [*head, "added", *tail],
            head + tail[1:],
            tail + head,
        )
    ]
    rows = [
        (
            n,
            f"{generate_text(100 + n, 40 + n % 11)} {copy} {generate_text(5000 + n, 40)}",
        )
        for n, copy in enumerate(copies)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, items), threshold=threshold
    )
    assert rows_of(leaks, "doc_id", "item_id", "word", "similarity") == list(
        reference_best_passages(rows, items, threshold)
    )


def test_passages_are_truncated_only_at_document_boundaries(spark):
    words = generate_text(1, 44).split()
    head = " ".join(words[:38])
    tail = " ".join(words[6:])
    rows = [
        (1, f"{generate_text(2, 9)} {head}"),
        (2, f"{tail} {generate_text(2, 9)}"),
        (3, f"{head} {generate_text(2, 9)}"),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, [" ".join(words)]))
    assert rows_of(leaks, "doc_id", "word", "similarity") == [
        (1, 9, 0.85),
        (2, 0, 0.85),
    ]


@pytest.mark.parametrize("blocks", [HammingBlocks(7, 4), HammingBlocks(5, 3)])
def test_hamming_blocks_match_exactly_the_fingerprints_within_radius(spark, blocks):
    rng = Random(0)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        v ^ sum(1 << bit for bit in rng.sample(range(64), n % 10))
        for v in indexed
        for n in range(100)
    ]
    tables = [
        spark.createDataFrame([(v - 2**63,) for v in side], "fingerprint bigint")
        for side in (probes, indexed)
    ]
    expected = {
        (a - 2**63, b - 2**63)
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= blocks.radius
    }
    assert set(rows_of(blocks.matches(*tables))) == expected


def test_simhash_is_the_bitwise_majority_of_its_window(spark):
    rng = Random(1)
    pair_hashes = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    rows = [(pair_hashes, size % 7, size) for size in range(1, 50)]
    windows = spark.createDataFrame(rows, "pairs array<long>, start int, size int")
    for row in _with_simhash(windows, 49).collect():
        window_hashes = pair_hashes[row.start : row.start + row.size]
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in window_hashes) > row.size
        ]
        assert row.fingerprint % 2**64 == sum(1 << bit for bit in majority_bits)


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    items = benchmark(spark, [None, "", "too short", item, item])
    long_text = f"{generate_text(2, 200_000)} {item}"
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (4, "other"),
        (None, long_text),
    ]
    result = flag_contaminated(documents(spark, rows), items).collect()
    actual = Counter(
        (row.doc_id, row.contaminated, *map(tuple, row.leaks)) for row in result
    )
    clean = [(1, False), (2, False), (3, False), (4, False)]
    assert actual == Counter(
        [*clean, *[(4, True, (3, 0, 1.0))] * 2, (None, True, (3, 200_000, 1.0))]
    )
    assert clashing_columns_preserved(result)
    assert rows_of(
        flag_contaminated(documents(spark, rows[3:4]), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]
    assert flag_contaminated(documents(spark, []), items).collect() == []
