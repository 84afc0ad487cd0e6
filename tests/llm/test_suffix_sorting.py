import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hearthmart.llm.spilling import PriorityQueue, Scratch
from hearthmart.llm.suffix_sorting import sort_suffixes


def split_into_blocks(strings, size):
    return (
        pa.array(strings[start : start + size], pa.binary())
        for start in range(0, len(strings), size)
    )


@pytest.mark.parametrize("memory_bytes", [20_000, 1 << 26])
@pytest.mark.parametrize("alphabet", [b"ab", b"\0\xff", b"aaaaaaab", bytes(range(30))])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, alphabet, memory_bytes):
    for seed in range(4):
        rng = Random(seed)
        base = bytes(rng.choices(alphabet, k=90))
        strings = [
            base,
            b"",
            base[rng.randrange(90) :] + base[:7],
            base[: seed + 1] * 20,
            base,
            base[:1],
        ]
        with Scratch(str(tmp_path), memory_bytes) as scratch:
            positions, lcp = map(
                np.concatenate,
                zip(*sort_suffixes(split_into_blocks(strings, seed + 2), scratch)),
            )
        suffixes = [
            string[start:] for string in strings for start in range(len(string) + 1)
        ]
        actual = [suffixes[position] for position in positions]
        assert len(set(positions)) == len(positions)
        assert actual == sorted(filter(None, suffixes), reverse=True)
        assert lcp.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in zip(actual, actual[1:])),
        ]
    assert list(tmp_path.iterdir()) == []


def test_peak_memory_stays_bounded_as_shard_size_grows(tmp_path):
    def measure_peak_and_spill(n_strings):
        rng = Random(0)
        blocks = (
            pa.array([bytes(rng.choices(b"acgt", k=250)) for _ in range(10)])
            for _ in range(n_strings // 10)
        )
        arrow_baseline = pa.total_allocated_bytes()
        arrow_peak = 0
        tracemalloc.start()
        with Scratch(str(tmp_path), 2 << 20) as scratch:
            for _ in sort_suffixes(blocks, scratch):
                arrow_peak = max(
                    arrow_peak, pa.total_allocated_bytes() - arrow_baseline
                )
        peak = tracemalloc.get_traced_memory()[1] + arrow_peak
        tracemalloc.stop()
        return peak, scratch.spilled_bytes

    (small_peak, _), (large_peak, spilled_bytes) = measure_peak_and_spill(
        200
    ), measure_peak_and_spill(1000)
    assert large_peak < 2 * small_peak
    assert spilled_bytes > 3 * large_peak


def test_priority_queue_is_stable_with_spills_and_interleaved_pushes(tmp_path):
    keys = np.random.default_rng(0).choice([5, 5, 5, *range(40)], 600)
    with Scratch(str(tmp_path), 1000) as scratch:
        queue, popped = PriorityQueue(scratch), []
        for start in range(0, 600, 10):
            queue.push(
                pa.record_batch(
                    {
                        "key": keys[start : start + 10],
                        "arrival": np.arange(start, start + 10),
                    }
                )
            )
        for index, batch in enumerate(queue):
            popped += zip(*batch.to_pydict().values())
            if index < 20:
                queue.push(
                    pa.record_batch(
                        {"key": [popped[-1][0] + index % 3], "arrival": [600 + index]}
                    )
                )
    assert len(popped) == 620 and popped == sorted(popped)
    assert scratch.spilled_bytes > 0
