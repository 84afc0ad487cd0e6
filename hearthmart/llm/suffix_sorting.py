"""Build the suffix and longest common prefix (LCP) arrays for a shard of short strings by external induced sorting.

This is a vectorized version of Bingmann, Fischer and Osipov (Inducing suffix and LCP arrays in external memory,
2013). A suffix is *L-type* if the next suffix is smaller, and *S-type* otherwise. The *seeds* are the leftmost
S-type (LMS) suffixes, which directly follow an L-type suffix, and the string terminators. Ranking the LMS substrings
between seeds gives reduced strings of at most half the length, whose suffixes are sorted recursively. From the
sorted seeds, an ascending sweep through a priority queue induces the order of the L-type suffixes, and a descending
sweep induces the order of the S-type suffixes.

Each row holds everything the sweeps need, which avoids random access to the text:

- ``key``: twice the first symbol, plus 1 for an S-type suffix; negated in the descending sweep.
- ``position``: the position of the suffix in the shard.
- ``common``: the known common prefix length with the previous row, in bytes.
- ``chain``: the key and byte offset of every suffix from the previous seed to this row's seed.
- ``link``: the index of this suffix in ``chain``.
- ``text``: the bytes of the chain, plus enough lookahead to establish that its seed is S-type.

For adjacent suffixes induced from equal keys, the LCP is the width of their first symbol plus the minimum LCP between
their inducers. All other adjacent suffixes differ within their ``text`` bytes.
"""

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthmart.llm.arrays import (
    extract_byte_ranges,
    get_string_buffers,
    stable_argsort,
)
from hearthmart.llm.spilling import PriorityQueue, Scratch, Spool

# A chain entry packs its key into the high bits and its byte offset, modulo this power of two, into the low bits.
# Strings must be shorter than this limit.
MAX_STRING_LENGTH = 1 << 16


class _Block(NamedTuple):
    """Complete strings encoded as zero-terminated ``symbols``. Each symbol is determined by ``data[start:end]``."""

    data: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sort_suffixes(
    blocks: Iterable[pa.BinaryArray], scratch: Scratch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffix positions in descending suffix order, with each suffix's LCP in bytes with the previous one.

    Positions index the concatenated strings of all ``blocks``, counting one terminator after each string.
    """

    def encode_block(strings: pa.BinaryArray) -> _Block:
        data, offsets = get_string_buffers(strings)
        symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
        starts = np.insert(np.arange(len(data)), offsets[1:], offsets[1:])
        return _Block(data, symbols, starts, starts + (symbols > 0))

    return _induced_sort(map(encode_block, blocks), scratch)


def _induced_sort(
    blocks: Iterable[_Block], scratch: Scratch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    asc_queue = _queue_seeds(blocks, scratch)
    desc_queue = PriorityQueue(scratch)
    l_suffixes = Spool(scratch)
    for step in _sweep(asc_queue, 1):
        l_indices = np.flatnonzero(step.codes & 1 == 0)[::-1]
        l_suffixes.append(
            step.tuples(l_indices, -step.codes[l_indices], step.common[l_indices])
        )
    for batch in _shift_common_prefixes(l_suffixes.drain(backwards=True)):
        desc_queue.push(batch)
    for step in _sweep(desc_queue, -1):
        yield step.positions, step.common


def _queue_seeds(blocks: Iterable[_Block], scratch: Scratch) -> PriorityQueue:
    """Return a priority queue of all seeds in suffix order."""
    queue, substrings, ranks, sorted_seeds = (PriorityQueue(scratch) for _ in range(4))
    pending_seeds = Spool(scratch)
    local_blocks = Spool(scratch)
    position = slot = 0
    for block in blocks:
        seeds, starts, ends = _extract_seeds(block, position)
        is_lms = seeds["key"].to_numpy() > 1
        queue.push(seeds.filter(~is_lms))
        pending_seeds.append(seeds)
        # The LMS substring that starts at a seed is stored in the next seed's text column.
        encoded = seeds["text"][1:].filter(is_lms[:-1]).dictionary_encode()
        substrings.push(
            pa.record_batch(
                {
                    "key": encoded.dictionary,
                    "slot": slot + np.arange(len(encoded.dictionary)),
                }
            )
        )
        local_ids = np.zeros(len(seeds), np.int64)
        local_ids[is_lms] = encoded.indices.to_numpy() + 1
        local_blocks.append(
            pa.record_batch(
                [[arr] for arr in (block.data, local_ids, starts, ends)], _Block._fields
            )
        )
        position = position + len(block.symbols)
        slot = slot + len(encoded.dictionary)
    rank = position = 0
    for positions, lcp in (
        _induced_sort(
            _build_reduced_blocks(local_blocks, _rank_substrings(substrings, scratch)),
            scratch,
        )
        if slot
        else ()
    ):
        ranks.push(
            pa.record_batch(
                {
                    "key": positions,
                    "rank": rank - np.arange(len(positions)),
                    "common": lcp,
                }
            )
        )
        rank -= len(positions)
    for seeds in pending_seeds.drain():
        position += len(seeds)
        if lms_ranks := ranks.pop_below(position):
            lms_seeds = seeds.filter(seeds["key"].to_numpy() > 1)
            lms_ranks = pa.concat_batches(lms_ranks)
            sorted_seeds.push(
                _replace(
                    lms_seeds,
                    key=lms_ranks["rank"],
                    common=lms_ranks["common"],
                    code=lms_seeds["key"],
                )
            )
    for batch in _shift_common_prefixes(
        _replace(batch, key=batch["code"]).drop_columns("code")
        for batch in sorted_seeds
    ):
        queue.push(batch)
    return queue


def _extract_seeds(
    block: _Block, first_position: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return a block's seed rows and the start and end byte offsets of each seed's LMS substring."""
    symbols = block.symbols
    run_starts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
    next_run = np.repeat(
        np.append(run_starts, len(symbols) - 1),
        np.diff(run_starts, prepend=0, append=len(symbols)),
    )
    is_s_type = (symbols[next_run] > symbols) | (symbols == 0)
    seeds = np.flatnonzero(is_s_type & ~np.roll(is_s_type, 1) | (symbols == 0))
    is_terminator = symbols[seeds] == 0
    chain_starts = np.append(0, (seeds + is_terminator)[:-1])
    text_ends = block.ends[np.where(is_terminator, seeds, next_run[seeds])]
    codes = 2 * symbols + is_s_type
    columns = {
        "key": codes[seeds],
        "position": first_position + seeds,
        "common": np.zeros(len(seeds), np.uint16),
        "link": (seeds - chain_starts).astype(np.uint16),
        "chain": extract_byte_ranges(
            codes * MAX_STRING_LENGTH | block.starts & MAX_STRING_LENGTH - 1,
            chain_starts,
            seeds + 1,
        ),
        "text": extract_byte_ranges(block.data, block.starts[chain_starts], text_ends),
    }
    return (
        pa.record_batch(columns),
        block.starts[seeds],
        np.where(is_terminator, text_ends, np.roll(text_ends, -1)),
    )


def _rank_substrings(substrings: PriorityQueue, scratch: Scratch) -> PriorityQueue:
    """Dense-rank the LMS substrings in byte order, starting at 1, and return a queue of ranks keyed by slot."""
    ranks_by_slot = PriorityQueue(scratch)
    last_rank = 0
    last_key = None
    for batch in substrings:
        keys = batch["key"]
        ranks = (
            last_rank
            + (keys[0].as_py() != last_key)
            + keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        ranks_by_slot.push(pa.record_batch({"key": batch["slot"], "name": ranks}))
        last_rank, last_key = ranks[-1], keys[-1].as_py()
    return ranks_by_slot


def _build_reduced_blocks(
    local_blocks: Spool, ranks_by_slot: PriorityQueue
) -> Iterator[_Block]:
    slot = 0
    for block_batch in local_blocks.drain():
        block = _Block(*(column.flatten().to_numpy() for column in block_batch.columns))
        slot += block.symbols.max()
        rank_lookup = np.concatenate(
            [[0], *(batch["name"] for batch in ranks_by_slot.pop_below(slot))]
        )
        yield block._replace(symbols=rank_lookup[block.symbols])


def _shift_common_prefixes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shift the LCPs of reversed rows by one so each refers to the previous row again. Reset to 0 on a key change."""
    last_key, last_lcp = 0, np.uint16(0)
    for batch in batches:
        keys = np.append(last_key, batch["key"])
        lcp = np.append(last_lcp, batch["common"])
        yield _replace(batch, common=lcp[:-1] * (keys[:-1] == keys[1:]))
        last_key, last_lcp = keys[-1], lcp[-1]


def _replace(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


class _SweepStep:
    """The sorted suffixes of one sweep step: a popped batch and the suffixes it induces below its maximum key.

    ``codes`` are the unsigned keys. ``next_codes`` and ``next_widths`` describe the symbol preceding each suffix.
    They are only valid where ``induces`` is true, meaning the suffix induces another one in this sweep.
    """

    def __init__(self, batch: pa.RecordBatch, sign: int):
        self._batch = batch
        chains, offsets = get_string_buffers(batch["chain"])
        entries = chains.view(np.int64)
        keys = batch["key"].to_numpy()
        chain_idx = batch["link"].to_numpy()
        rows = np.arange(len(batch))
        entry_idx = offsets[:-1] // 8 + chain_idx
        sizes = []
        # Layer d holds the suffixes that start d symbols before the popped suffixes.
        layers, layer_inducers = [], []
        while len(rows):
            preceding = entries[entry_idx - 1]
            induces = (chain_idx[rows] > len(sizes)) & (
                preceding & MAX_STRING_LENGTH == (sign < 0) * MAX_STRING_LENGTH
            )
            in_step = np.flatnonzero(
                induces & (sign * (preceding // MAX_STRING_LENGTH) < keys[-1])
            )
            layers.append(
                (
                    rows,
                    entries[entry_idx],
                    preceding,
                    induces,
                    np.full(len(rows), len(sizes), np.uint16),
                )
            )
            layer_inducers.append(sum(sizes) + in_step)
            sizes.append(len(rows))
            rows = rows[in_step]
            entry_idx = entry_idx[in_step] - 1
        # For each suffix, the index of the suffix it induces within this step, or -1 if there is none.
        self.next_places, columns = np.full(sum(sizes), -1), layers[0]
        if layers[1:]:
            columns, inducers = list(map(np.concatenate, zip(*layers))), np.concatenate(
                layer_inducers
            )
            order, ranks = _compute_merge_order(
                sign * (columns[1] // MAX_STRING_LENGTH), inducers
            )
            columns = [column[order] for column in columns]
            self.next_places[ranks[inducers]] = ranks[len(batch) :]
        self._rows, current, preceding, self.induces, self._depth = columns
        self._offsets = (current - entries[offsets[self._rows] // 8]).astype(np.uint16)
        self.codes = current // MAX_STRING_LENGTH
        self.next_codes = preceding // MAX_STRING_LENGTH
        self.next_widths = (current - preceding).astype(np.uint16)
        self.positions = batch["position"].to_numpy()[self._rows] - self._depth
        self.common = batch["common"].to_numpy()[self._rows] * (self._depth == 0)

    def compare_texts(self, prev_text: bytes) -> bytes:
        """Extend the LCPs in ``common`` by comparing adjacent suffixes' ``text``, and return the last suffix's text."""
        text, offsets = get_string_buffers(self._batch["text"])
        start = offsets[self._rows] + self._offsets
        stop = offsets[1:][self._rows]
        max_lcp = np.minimum(stop[1:] - start[1:], stop[:-1] - start[:-1])
        words = np.ndarray(
            len(text) + 1, "<u8", np.append(text, np.zeros(8, np.uint8)), strides=1
        )
        pairs = np.flatnonzero(self.common[1:] < max_lcp)
        while len(pairs):
            lcp = self.common[pairs + 1]
            limit = max_lcp[pairs]
            diff_bits = words[start[pairs] + lcp] ^ words[start[pairs + 1] + lcp]
            new_lcp = np.minimum(
                lcp + (np.bitwise_count(~diff_bits & diff_bits - 1) >> 3), limit
            )
            self.common[pairs + 1] = new_lcp
            pairs = pairs[(diff_bits == 0) & (new_lcp < limit)]
        self.common[0] = max(
            self.common[0],
            len(commonprefix([prev_text, text[start[0] : stop[0]].tobytes()])),
        )
        return text[start[-1] : stop[-1]].tobytes()

    def tuples(
        self, indices: np.ndarray, keys: np.ndarray, lcp: np.ndarray, back: int = 0
    ) -> pa.RecordBatch:
        """Build rows for the suffixes that start ``back`` symbols before those at ``indices``."""
        payload = self._batch.select(["link", "chain", "text"]).take(
            self._rows[indices]
        )
        chain_idx = payload["link"].to_numpy() - self._depth[indices] - np.uint16(back)
        columns = [
            keys,
            self.positions[indices] - back,
            lcp,
            chain_idx,
            payload["chain"],
            payload["text"],
        ]
        return pa.record_batch(columns, self._batch.schema.names)


def _compute_merge_order(
    keys: np.ndarray, inducers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that sorts the popped and induced suffixes, and its inverse.

    Induced suffixes come last in ``keys``, and ``inducers`` gives the index of each one's inducer. Ties follow
    inducer order. Each pass re-sorts the groups of equal keys whose inducers are out of order.
    """
    n_popped = len(keys) - len(inducers)
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys))
    induced_idx = np.flatnonzero(order >= n_popped)
    groups = np.cumsum(np.diff(keys[order[induced_idx]], prepend=0) != 0)
    while True:
        sort_key = groups * len(keys) + ranks[inducers[order[induced_idx] - n_popped]]
        unsorted = np.flatnonzero(
            np.bincount(
                groups[1:][sort_key[1:] < sort_key[:-1]], minlength=groups[-1] + 1
            )[groups]
        )
        if not len(unsorted):
            return order, ranks
        reorder_idx = induced_idx[unsorted]
        order[reorder_idx] = order[reorder_idx[stable_argsort(sort_key[unsorted])]]
        ranks[order[reorder_idx]] = reorder_idx


def _sweep(queue: PriorityQueue, sign: int) -> Iterator[_SweepStep]:
    """Pop all suffixes in order, inducing each preceding suffix that is L-type (``sign`` 1) or S-type (-1)."""
    last_text = b""
    propagator = _CommonPrefixPropagator()
    for batch in queue:
        step = _SweepStep(batch, sign)
        last_text = step.compare_texts(last_text)
        inducers, lcp = propagator.advance(step)
        deferred = step.next_places[inducers] < 0
        queue.push(
            step.tuples(
                inducers[deferred],
                sign * step.next_codes[inducers[deferred]],
                lcp[deferred],
                back=1,
            )
        )
        yield step


class _CommonPrefixPropagator:
    """Propagates LCP values from a sweep's inducers to the suffixes they induce.

    A single key can span many steps. For each key induced from it, the latest inducer and its LCP with the sweep's
    last suffix are retained as state and prepended to the next step.
    """

    def __init__(self) -> None:
        self._codes = np.zeros(0, np.int64)
        self._shared = np.zeros(0, np.uint16)

    def advance(self, step: _SweepStep) -> tuple[np.ndarray, np.ndarray]:
        """Finalize ``step.common`` and return the inducers, sorted by induced key, with the induced suffixes' LCPs."""
        n_retained = len(self._codes)
        inducers = np.flatnonzero(step.induces)
        codes = np.append(self._codes, step.next_codes[inducers])
        order = stable_argsort(codes)
        codes = codes[order]
        indices = np.append(np.arange(n_retained), n_retained + inducers)[order]
        # Consecutive inducers of the same key produce adjacent suffixes.
        successors = np.flatnonzero(codes[1:] == codes[:-1]) + 1
        left = indices[successors - 1]
        right = indices[successors]
        widths = step.next_widths[right - n_retained]
        targets = step.next_places[right - n_retained]
        # Suffixes induced within this step lie between other inducers, so raise their LCPs until they converge.
        in_step = np.flatnonzero(targets >= 0)
        while True:
            adjacent_lcp = self._gaps(step)
            range_min = _SparseTable(adjacent_lcp)
            induced_lcp = widths[in_step] + range_min(left[in_step], right[in_step])
            if np.all(induced_lcp <= step.common[targets[in_step]]):
                break
            step.common[targets[in_step]] = np.maximum(
                induced_lcp, step.common[targets[in_step]]
            )
        lcp = np.zeros(len(codes), np.uint16)
        lcp[successors] = widths + range_min(left, right)

        last_key_start = np.argmax(step.codes == step.codes[-1])
        is_latest = (np.diff(codes, append=-1) != 0) & (
            indices >= (n_retained + last_key_start if last_key_start else 0)
        )
        self._remember(codes[is_latest], indices[is_latest], adjacent_lcp)
        return indices[indices >= n_retained] - n_retained, lcp[indices >= n_retained]

    def _gaps(self, step: _SweepStep) -> np.ndarray:
        """Return the LCP array for the retained inducers followed by the step's suffixes."""
        if not len(self._shared):
            return step.common
        boundary_lcp = min(self._shared[-1], step.common[0])
        return np.concatenate(
            [[np.uint16(0)], self._shared[:-1], [boundary_lcp], step.common[1:]]
        )

    def _remember(
        self, codes: np.ndarray, indices: np.ndarray, adjacent_lcp: np.ndarray
    ) -> None:
        lcp = np.append(
            np.minimum.accumulate(adjacent_lcp[:0:-1])[::-1],
            np.uint16(MAX_STRING_LENGTH - 1),
        )[indices]
        order = np.argsort(lcp)[np.count_nonzero(lcp == 0) :]
        self._codes, self._shared = codes[order], lcp[order]


class _SparseTable:
    """Answers range minimum queries over ``(after, through]`` using precomputed minima of power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def __call__(self, after: np.ndarray, through: np.ndarray) -> np.ndarray:
        level = np.frexp(through - after)[1] - 1
        row_offset = level * self._table.shape[1] + 1
        flat_table = self._table.ravel()
        return np.minimum(
            flat_table[row_offset + after],
            flat_table[row_offset + through - (1 << level)],
        )
