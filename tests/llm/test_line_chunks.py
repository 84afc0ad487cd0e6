from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
import xxhash

from hearthmart.llm.line_chunks import drop_repeated_chunks, split_into_line_chunks
from tests.llm.corpus import documents, clashing_columns_preserved, generate_text


def lines(seed, count):
    return [generate_text(1000 * seed + line, 4) for line in range(count)]


def reference_chunks(text, window, radius):
    doc_lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in doc_lines]
    rolling_hashes = []
    for i in range(len(doc_lines)):
        value = 0
        for lag in range(min(window, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % 2**64
        rolling_hashes.append(value - (value >> 63 << 64))
    candidates = range(radius + 1, len(doc_lines) - radius)
    boundaries = [
        i
        for i in candidates
        if rolling_hashes[i]
        < min(rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1])
    ]
    return [
        doc_lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(doc_lines)])
    ]


def reference_passages(doc_lines, doc_ids_by_pair):
    """Return the line ranges of the second chunking pass, given the document IDs for each pair of adjacent lines."""
    passages = [
        range(i, i + 1) for i, line in enumerate(doc_lines) if len(line.split()) >= 50
    ]
    pair_doc_ids = [doc_ids_by_pair[line_pair] for line_pair in pairwise(doc_lines)]
    for is_repeated, group in groupby(
        range(len(pair_doc_ids)), lambda i: len(pair_doc_ids[i]) > 1
    ):
        pair_indices = list(group)
        if (
            is_repeated
            and len(" ".join(doc_lines[pair_indices[0] : pair_indices[-1] + 2]).split())
            >= 50
        ):
            runs = (
                list(run) for _, run in groupby(pair_indices, pair_doc_ids.__getitem__)
            )
            passages += [range(run[0], run[-1] + 2) for run in runs]
    return passages


def reference_deduplicate(rows, window, radius):
    doc_ids_by_pair = defaultdict(list)
    first_occurrences = {}
    expected = {}
    for doc_id, text in rows:
        for line_pair in pairwise(text.split("\n")):
            doc_ids_by_pair[line_pair].append(doc_id)
    for doc_id, text in rows:
        doc_lines, removed_indices = text.split("\n"), set()
        boundaries = accumulate(
            map(len, reference_chunks(text, window, radius)), initial=0
        )
        chunks = [
            range(start, stop)
            for start, stop in pairwise(boundaries)
            if stop - start > 1
        ]
        for pass_index, pass_chunks in enumerate(
            [chunks, reference_passages(doc_lines, doc_ids_by_pair)]
        ):
            for chunk in pass_chunks:
                content = "\n".join(doc_lines[i] for i in chunk)
                location = (doc_id, chunk.start)
                if (
                    content.strip()
                    and first_occurrences.setdefault((pass_index, content), location)
                    != location
                ):
                    removed_indices.update(chunk)
        expected[doc_id] = (
            "\n".join(
                line for i, line in enumerate(doc_lines) if i not in removed_indices
            ),
            len(removed_indices),
        )
    return expected


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (3, 2)])
def test_matches_sequential_reference_implementation(spark, window, radius):
    shared = lines(99, 40)
    rows = [
        (
            n,
            "\n".join(
                lines(n, n % 5) + shared[n % 7 : 40 - n % 3] + lines(50 + n, n % 4)
            ),
        )
        for n in range(30)
    ]
    rows += [
        (40, rows[3][1]),
        (41, "\n".join(lines(77, 12) * 3)),
        (42, "one line"),
        (43, "one line"),
        (44, "\n\n"),
    ]
    rows += [
        (n, "\n".join(lines(100 + n, 3) + lines(98, 12) + lines(200 + n, 2)))
        for n in range(50, 55)
    ]
    expected = reference_deduplicate(rows, window, radius)
    result = drop_repeated_chunks(
        documents(spark, rows), window=window, radius=radius
    ).collect()
    assert {row.doc_id: (row.text, row.n_removed_lines) for row in result} == expected
    assert expected[40][0] == ""
    assert all(
        expected[n][1] == 40 - n % 3 - n % 7 for n in range(1, 30)
    ), "a shifted passage must go whole"


@pytest.mark.usefixtures("tight_limits")
def test_removes_entire_duplicate_passage_regardless_of_line_count(spark):
    rows, expected = [], {}
    for n_lines in range(1, 7):
        passage = [
            generate_text(9000 + 10 * n_lines + line, 60 // n_lines)
            for line in range(n_lines)
        ]
        for copy_index in range(15):
            doc_id = 100 * n_lines + copy_index
            before = lines(doc_id, copy_index % 4)
            after = [*lines(doc_id + 50, 1 + copy_index % 3), "All rights reserved."]
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected[doc_id] = "\n".join(before + after) if copy_index else rows[-1][1]
        rows.append((100 * n_lines + 99, expected[100 * n_lines]))
        expected[100 * n_lines + 99] = ""
    assert {
        row.doc_id: row.text
        for row in drop_repeated_chunks(documents(spark, rows)).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(200_000))
    short_text = "first\nsecond"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (None, short_text),
        (5, short_text),
        (5, "First\nsecond"),
    ]
    result = drop_repeated_chunks(documents(spark, rows)).collect()
    expected = [*rows[:4], (4, ""), (None, short_text), (5, ""), rows[-1]]
    assert Counter((row.doc_id, hash(row.text)) for row in result) == Counter(
        (n, hash(text)) for n, text in expected
    )
    assert clashing_columns_preserved(result)
    assert drop_repeated_chunks(documents(spark, [])).collect() == []


def test_chunking_plan_has_no_shuffle_or_python_udf(spark, sample_dir, capsys):
    split_into_line_chunks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
