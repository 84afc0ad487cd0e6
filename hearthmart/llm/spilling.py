"""Task-local buffers and priority queues that spill to disk when they exceed the task's memory budget."""

import uuid
from collections import deque
from collections.abc import Iterator
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from hearthmart.llm.arrays import stable_argsort

_MAX_RANGES = 32


class Scratch:
    """Manages the memory budget shared by a task's spools and a private spill directory under ``parent_uri``."""

    def __init__(self, parent_uri: str, memory_bytes: int):
        self._parent = parent_uri
        self._memory_bytes = memory_bytes
        self._folder: str | None = None
        self.files: fs.FileSystem | None = None
        self.holders: set[Spool] = set()
        self.held_bytes = self.spilled_bytes = 0
        # Rows processed per batch. Each takes a few hundred bytes, including temporary arrays.
        self.batch_rows = min(max(memory_bytes // 1024, 16), 1 << 16)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        if self._folder:
            self.files.delete_dir(self._folder)

    def make_room(self) -> None:
        while self.held_bytes > self._memory_bytes:
            max(self.holders, key=attrgetter("held_bytes")).spill()

    def new_file(self) -> str:
        if not self._folder:
            self.files, parent_path = fs.FileSystem.from_uri(self._parent)
            self._folder = f"{parent_path}/{uuid.uuid4().hex}"
            self.files.create_dir(self._folder)
        return f"{self._folder}/{uuid.uuid4().hex}.arrow"


class Spool:
    """A read-once buffer of record batches. Older batches may be spilled to disk."""

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        self._stored: deque[tuple[str, deque[int]]] = deque()
        self._held: deque[pa.RecordBatch] = deque()
        self.rows = self.held_bytes = 0

    def append(self, batch: pa.RecordBatch) -> None:
        if len(batch):
            self._held.append(batch)
            self.rows += len(batch)
            self._account(batch.get_total_buffer_size())
            self._scratch.make_room()

    def drain(self, backwards: bool = False) -> Iterator[pa.RecordBatch]:
        """Remove and yield batches in FIFO order, or in LIFO order if ``backwards`` is set."""
        pop_next = deque.pop if backwards else deque.popleft
        while self.rows:
            if self._held and (backwards or not self._stored):
                batch = pop_next(self._held)
                self._account(-batch.get_total_buffer_size())
            else:
                path, unread_indices = self._stored[-1 if backwards else 0]
                with self._scratch.files.open_input_file(path) as file:
                    batch = pa.ipc.open_file(file).get_batch(pop_next(unread_indices))
                if not unread_indices:
                    self._scratch.files.delete_file(pop_next(self._stored)[0])
            self.rows -= len(batch)
            yield batch

    def spill(self) -> None:
        """Spill the in-memory batches to an Arrow IPC file."""
        path = self._scratch.new_file()
        write_options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with (
            self._scratch.files.open_output_stream(path) as file,
            pa.ipc.new_file(
                file, self._held[0].schema, options=write_options
            ) as writer,
        ):
            for batch in self._held:
                writer.write_batch(batch)
        self._stored.append((path, deque(range(len(self._held)))))
        self._held.clear()
        self._scratch.spilled_bytes += self.held_bytes
        self._account(-self.held_bytes)

    def _account(self, delta_bytes: int) -> None:
        self.held_bytes += delta_bytes
        self._scratch.held_bytes += delta_bytes
        (
            self._scratch.holders.add
            if self.held_bytes
            else self._scratch.holders.discard
        )(self)


class PriorityQueue:
    """A monotone priority queue of rows ordered by an integer or binary ``key``. Ties keep insertion order.

    A pushed key must not be smaller than any key already popped. Rows are range-partitioned by key into spools.
    Only the first partition is ever sorted, after being split until it fits in one batch.
    """

    def __init__(self, scratch: Scratch):
        self._scratch = scratch
        # Each partition holds its rows and a sample of their keys. _fences[i] is the lower bound of partition i + 1.
        self._ranges: list[tuple[Spool, list]] = [(Spool(scratch), [])]
        self._fences: list = []
        self._floor = None
        self._rest: pa.RecordBatch | None = None

    def push(self, batch: pa.RecordBatch) -> None:
        keys = batch["key"].to_numpy(zero_copy_only=False)
        partition_ids = np.searchsorted(
            np.array(self._fences, keys.dtype), keys, "right"
        )
        order = np.argsort(partition_ids.astype(np.uint16), kind="stable")
        sizes = np.bincount(partition_ids)
        for (spool, sample), (start, stop) in zip(
            self._ranges, pairwise([0, *np.cumsum(sizes).tolist()])
        ):
            if start < stop:
                spool.append(
                    batch
                    if stop - start == len(batch)
                    else batch.take(order[start:stop])
                )
                sample += keys[
                    order[start : stop : max(self._scratch.batch_rows // 64, 4)]
                ].tolist()

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        """Pop batches in ascending key order until the queue is empty. Rows may be pushed during iteration."""
        while (batch := self._pop()) is not None:
            yield batch

    def pop_below(self, upper_bound: int) -> list[pa.RecordBatch]:
        """Pop all rows with keys below ``upper_bound``. Only valid once all rows have been pushed."""
        batches = []
        while (batch := self._rest or self._pop()) is not None:
            split_index = int(np.searchsorted(batch["key"].to_numpy(), upper_bound))
            batches += [batch[:split_index]] * bool(split_index)
            self._rest = batch[split_index:]
            if self._rest:
                break
        return batches

    def _pop(self) -> pa.RecordBatch | None:
        while self._ranges[0][0].rows or self._fences:
            spool, sample = self._ranges[0]
            if not spool.rows:
                self._floor = self._fences.pop(0)
                del self._ranges[0]
            elif self._floor is not None and self._fences[:1] == [
                _next_key(self._floor)
            ]:
                sample.clear()
                return self._oldest(spool)
            elif spool.rows <= self._scratch.batch_rows:
                sample.clear()
                batch = self._oldest(spool)
                keys = batch["key"]
                return batch.take(
                    pc.sort_indices(keys)
                    if keys.type == pa.binary()
                    else stable_argsort(keys.to_numpy())
                )
            else:
                self._split_first()
        return None

    def _oldest(self, spool: Spool) -> pa.RecordBatch:
        batches = []
        max_remaining_rows = spool.rows - self._scratch.batch_rows
        for batch in spool.drain():
            batches.append(batch)
            if spool.rows <= max_remaining_rows:
                break
        return pa.concat_batches(batches)

    def _split_first(self) -> None:
        """Split the first partition at sampled quantiles. The median key and hot keys each get their own partition."""
        spool, sample = self._ranges[0]
        sample.sort()
        n_partitions = min(2 * spool.rows // self._scratch.batch_rows, _MAX_RANGES)
        pivots = [
            sample[len(sample) * i // n_partitions] for i in range(1, n_partitions)
        ]
        isolated_keys = [
            pivots[len(pivots) // 2],
            *(key for key, next_pivot in pairwise(pivots) if key == next_pivot),
        ]
        boundaries = sorted(
            {*pivots, *map(_next_key, isolated_keys)} - {self._floor, *self._fences[:1]}
        )
        self._fences[:0] = boundaries
        self._ranges[:1] = [
            (Spool(self._scratch), []) for _ in range(len(boundaries) + 1)
        ]
        while spool.rows:
            self.push(self._oldest(spool))


def _next_key(key: int | bytes) -> int | bytes:
    return key + b"\0" if isinstance(key, bytes) else key + 1
