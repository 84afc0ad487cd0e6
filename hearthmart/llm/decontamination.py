"""Detect benchmark contamination in documents using only Spark SQL.

1. Assign each item a size class: the size of a window it shares with every passage that meets the threshold. For
   each class, slide that window word by word over every document and item, and compute a 64-bit SimHash of its
   word bigrams.
2. Look up each fingerprint block by block in an index of the item fingerprints (Norouzi, Punjani and Fleet: Fast
   search in Hamming space with multi-index hashing, 2012), which finds every pair within the radius.
3. Compute the exact similarity for every passage that has enough hits on an item to reach the threshold.

As long as the index is small enough to broadcast, the first two steps run in a single scan without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.documents import (
    DOC_KEY,
    LOWERCASE_WORDS_SQL,
    join_to_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.runtime.workspace import StagedTable, stage

# Maximum number of bigrams per window. This keeps the generated code small enough for the JVM to compile.
_MAX_SIZE_CLASS = 63
_PAIR_HASHES = (
    "transform(slice(words, 2, size(words)), (word, at) -> xxhash64(words[at], word))"
)
# Start offset of each passage that contains at least ``min_hits`` of the sorted ``hits``, enumerated by its first hit.
_PASSAGE_STARTS = """
flatten(transform(
    transform(
        slice(hits, min_hits, size(hits)),
        (last, at) -> greatest(last + size + 1 - n_words, get(hits, at - 1) + 1)
    ),
    (earliest, at) -> IF(earliest > hits[at], array(), sequence(earliest, hits[at]))
))"""


@dataclass(frozen=True)
class HammingBlocks:
    """Multi-index hashing for Hamming distance search.

    Fingerprints within ``radius`` bits differ by at most ``radius // blocks`` bits in at least one of their ``blocks``.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "radius must not be negative, and blocks must be between 2 and 64"
            )

    def matches(self, probe_df: DataFrame, reference_df: DataFrame) -> DataFrame:
        """Join ``probe_df`` to each ``fingerprint`` in ``reference_df`` within the radius, returned as ``near``.

        A pair appears once per matching block.
        """
        variants = [
            f"transform(array({self._flips(width)}), flip -> {key} ^ flip)"
            for key, width in self._keys()
        ]
        fingerprints = reference_df.select("fingerprint").distinct()
        index = stage(
            fingerprints.selectExpr(
                "fingerprint AS near",
                f"explode(concat({', '.join(variants)})) AS entry",
            )
        )
        probes = probe_df.selectExpr(
            "*", f"explode(array({', '.join(key for key, _ in self._keys())})) AS probe"
        )
        join_condition = F.expr(
            f"probe = entry AND bit_count(fingerprint ^ near) <= {self.radius}"
        )
        return probes.join(index.lookup, join_condition).drop("probe", "entry")

    def _keys(self) -> list[tuple[str, int]]:
        """Return each block's join key (SQL for its bits, tagged with the block index) and its width."""
        bit_ranges = list(
            pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        )
        max_width = max(high - low for low, high in bit_ranges)
        return [
            (
                f"(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L | {block << max_width}L)",
                high - low,
            )
            for block, (low, high) in enumerate(bit_ranges)
        ]

    def _flips(self, width: int) -> str:
        bit_sets = (
            bits
            for n_flips in range(self.radius // self.blocks + 1)
            for bits in combinations(range(width), n_flips)
        )
        return ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_sets)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hamming: HammingBlocks = HammingBlocks(),
) -> DataFrame:
    """Return the best match per document and leaked item: ``DOC_KEY``, ``item_id``, ``similarity`` and ``word``.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored. The similarity is the weighted
    Jaccard index between the shingles of the item and those of the equal-length passage at the zero-based offset
    ``word`` (the earliest on ties). Shingles are counted with multiplicity and weighted by inverse item frequency.
    Items with the same words are deduplicated, keeping the smallest id. Items shorter than one shingle, including
    null ones, never match. No passage that meets ``threshold`` is missed, regardless of the Hamming radius. A copy
    truncated by the start or end of the document is scored on the part that remains.
    """
    if shingle_words < 2 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need two words or more, and the threshold must be above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, shingle_words)
    weights, item_shingles = _compute_shingle_weights(items, shingle_words)
    items = _with_bounds(items, item_shingles, shingle_words, threshold)
    window_sizes = sorted(items.metrics["sizes"]) or [1]
    width = max(window_sizes) | 1
    item_offsets = items.rows.withColumn("pairs", F.expr(_PAIR_HASHES)).selectExpr(
        "*", "explode(sequence(0, size(pairs) - size)) AS start"
    )
    item_windows = stage(
        _with_simhash(item_offsets, width).select(
            "item", "size", "start", "fingerprint"
        )
    )
    hits = (
        hamming.matches(
            _fingerprint_windows(docs, window_sizes, width), item_windows.rows
        )
        .select(*DOC_KEY, "size", "start", "near")
        .distinct()
        .join(
            item_windows.lookup.withColumnsRenamed(
                {"start": "offset", "fingerprint": "near"}
            ),
            ["near", "size"],
        )
    )
    candidate_positions = (
        aggregate(
            hits,
            [*DOC_KEY, "item"],
            hits="sort_array(collect_set(start))",
            origins="collect_set(start - offset)",
        )
        .join(items.lookup.select("item", "n_words", "size", "min_hits"), "item")
        .selectExpr(
            *DOC_KEY,
            "item",
            "n_words",
            "origins",
            f"explode({_PASSAGE_STARTS}) AS word",
        )
        .selectExpr(
            *DOC_KEY,
            "struct(item, word, n_words, array_contains(origins, word) AS aligned) AS place",
        )
    )
    candidates = stage(
        aggregate(candidate_positions, DOC_KEY, places="collect_set(place)")
    )
    passages = (
        select_keyed_texts(docs)
        .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
        .join(candidates.lookup, F.expr("id <=> doc_id AND hash = text_hash"))
        .selectExpr(*DOC_KEY, "places", f"{LOWERCASE_WORDS_SQL} AS words")
        .selectExpr(*DOC_KEY, "words", "inline_outer(places)")
        .filter("aligned OR word BETWEEN 0 AND greatest(size(words) - n_words, 0)")
        .selectExpr(
            *DOC_KEY,
            "item",
            "word",
            "slice(words, greatest(word, 0) + 1, n_words + least(word, 0)) AS words",
        )
        .join(
            items.lookup.selectExpr("item", "words AS item_words", "max_lost"), "item"
        )
        .filter("size(array_except(item_words, words)) <= max_lost")
        .select(*DOC_KEY, "item", "word", "words")
        .distinct()
    )
    verified = _compute_similarities(
        passages, items, weights, item_shingles, shingle_words
    ).filter(F.col("similarity") >= threshold)
    best_matches = aggregate(
        verified,
        [*DOC_KEY, "item", "item_id"],
        best="max(struct(similarity, -greatest(word, 0) AS early))",
    )
    return best_matches.selectExpr(
        *DOC_KEY, "item_id", "best.similarity AS similarity", "-best.early AS word"
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns to ``docs``. ``options`` are passed to ``find_leaks``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are searched in full.
    Duplicate rows get the same result, extra columns pass through, and empty input returns an empty result.
    """
    leaks = find_leaks(docs, benchmark, **options)
    leaks_by_doc = stage(
        aggregate(
            leaks,
            DOC_KEY,
            leaks="sort_array(collect_list(struct(item_id, word, similarity)))",
        )
    )
    return unpack_rows(
        join_to_documents(docs, leaks_by_doc.lookup),
        contaminated="leaks IS NOT NULL",
        leaks="nvl(leaks, array())",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, preserving the input columns."""
    contaminated_keys = stage(find_leaks(docs, benchmark, **options).select(*DOC_KEY))
    return unpack_rows(join_to_documents(docs, contaminated_keys.lookup, "left_anti"))


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> StagedTable:
    """Tokenize and deduplicate the benchmark items, dropping those shorter than one shingle."""
    tokenized = benchmark.selectExpr(
        "item_id", f"{LOWERCASE_WORDS_SQL} AS words"
    ).filter(f"size(words) >= {shingle_words}")
    items = aggregate(tokenized, ["words"], item_id="min(item_id)")
    return stage(
        items.selectExpr("*", "xxhash64(words) AS item", "size(words) AS n_words")
    )


def _shingle_weight_sql(items: StagedTable, item_frequency: str) -> str:
    """Return SQL for a shingle's IDF weight. The weight is an integer so that sums are deterministic."""
    return f"bigint(1000 * ln(1 + {max(items.count, 1)} / {item_frequency}))"


def _compute_shingle_weights(
    items: StagedTable, shingle_words: int
) -> tuple[StagedTable, StagedTable]:
    """Return the ``weight`` of each distinct shingle, and each item's shingles joined with their weights."""
    item_shingles = _count_shingles(
        items.rows, ["item"], shingle_words
    ).withColumnRenamed("times", "item_times")
    weights = stage(
        aggregate(
            item_shingles, ["shingle"], weight=_shingle_weight_sql(items, "count(*)")
        )
    )
    return weights, stage(
        item_shingles.join(weights.lookup, "shingle"), lightest="nvl(min(weight), 0)"
    )


def _with_bounds(
    items: StagedTable, item_shingles: StagedTable, shingle_words: int, threshold: float
) -> StagedTable:
    """Add each item's ``item_total`` weight and the pruning bounds satisfied by any passage that meets ``threshold``.

    Such a passage is missing at most ``max_lost`` of the item's shingles. The rest form runs that can only be broken
    by a shingle that is not in the item, or by a fork, where the item repeats the overlap of two shingles. The passage
    therefore contains at least ``min_hits`` of the item's windows of ``size`` bigrams unchanged. Sizes are rounded
    down to one less than a power of two to limit the number of size classes.
    """

    def count_within_budget_sql(penalty: float) -> str:
        cost_sql = f"so_far.spent + weight + {penalty}D"
        merge_sql = f"struct(so_far.n + int({cost_sql} <= {1 - threshold + 1e-9}D * item_total) AS n, {cost_sql} AS spent)"
        return f"aggregate(weights, struct(0 AS n, 0D AS spent), (so_far, weight) -> {merge_sql}).n"

    item_weights = aggregate(
        item_shingles.rows,
        ["item"],
        item_total="sum(weight * item_times)",
        weights="sort_array(flatten(collect_list(array_repeat(weight, int(item_times)))))",
    )
    overlaps_sql = f"transform(sequence(1, size(weights) + 1), first -> xxhash64(slice(words, first, {shingle_words - 1})))"
    items_with_bounds = items.rows.join(item_weights, "item").selectExpr(
        "*",
        f"least({count_within_budget_sql(0)}, size(weights) - 1) AS max_lost",
        f"{count_within_budget_sql(threshold * item_shingles.metrics['lightest'])} AS max_foreign",
        f"2 * (size(weights) + 1 - size(array_distinct({overlaps_sql}))) AS max_forks",
        "max_foreign + max_forks + 1 AS max_runs",
        f"ceil((size(weights) - max_lost) / max_runs) + {shingle_words - 2} AS run_pairs",
        "shiftleft(1, length(bin(run_pairs + 1)) - 1) - 1 AS rounded",
        f"least(greatest(rounded, {shingle_words - 1}), {_MAX_SIZE_CLASS}) AS size",
        f"size(weights) - max_lost - max_runs * greatest(size - {shingle_words - 1}, 0) AS min_hits",
    )
    columns = [*items.rows.columns, "item_total", "max_lost", "size", "min_hits"]
    return stage(items_with_bounds.select(*columns), sizes="collect_set(size)")


def _fingerprint_windows(
    docs: DataFrame, window_sizes: Sequence[int], width: int
) -> DataFrame:
    windows = (
        select_keyed_texts(docs)
        .selectExpr(*DOC_KEY, f"{LOWERCASE_WORDS_SQL} AS words")
        .selectExpr(*DOC_KEY, f"{_PAIR_HASHES} AS pairs")
        .selectExpr("*", f"explode(array({', '.join(map(str, window_sizes))})) AS size")
        .selectExpr(
            "*",
            "explode(IF(size(pairs) < size, array(), sequence(0, size(pairs) - size))) AS start",
        )
    )
    return _with_simhash(windows, width).select(
        *DOC_KEY, "size", "start", "fingerprint"
    )


def _with_simhash(windows: DataFrame, width: int) -> DataFrame:
    """Add the SimHash ``fingerprint``: the bitwise majority of the ``size`` hashes in ``pairs`` at offset ``start``.

    A tree of carry-save adders counts all 64 bits in parallel. Windows are padded to ``width``, which must be odd,
    with votes that cancel out, and the counters are biased so that a majority makes them overflow.
    """
    padding = ", ".join(f"{-(i % 2)}L" for i in range(width))
    df = windows.withColumn(
        "votes",
        F.expr(
            f"concat(nvl(slice(pairs, start + 1, size), array()), array({padding}))"
        ),
    )
    operands = [f"vote{i}" for i in range(width)]
    # Keep the votes non-nullable, or a join's null check is pushed down through the adders and triples in size per level.
    df = df.selectExpr(
        "*", *(f"coalesce(votes[{i}], 0) AS {name}" for i, name in enumerate(operands))
    )
    counter_bits = width.bit_length()
    adder_ids = count()
    bias = (1 << counter_bits) - 1 - width // 2
    for bit in range(counter_bits):
        operands, carries = operands + ["-1L"] * (bias >> bit & 1), []
        while len(operands) > 1:
            sums, columns = [], []
            operands += ["0L"] * (len(operands) == 2)
            while len(operands) > 2:
                a = operands.pop()
                b = operands.pop()
                c = operands.pop()
                adder_id = next(adder_ids)
                columns += [
                    f"{a} ^ {b} ^ {c} AS sum{adder_id}",
                    f"{a} & {b} | {c} & ({a} | {b}) AS carry{adder_id}",
                ]
                sums.append(f"sum{adder_id}")
                carries.append(f"carry{adder_id}")
            df, operands = df.selectExpr("*", *columns), operands + sums
            if "sum0" in sums:
                df = _split_codegen_stage(df)
        operands = carries
    return df.selectExpr(*windows.columns, f"{' | '.join(operands)} AS fingerprint")


def _split_codegen_stage(df: DataFrame) -> DataFrame:
    """Start a new codegen stage without repartitioning. The JVM does not JIT-compile methods over 8,000 bytes."""
    return df.coalesce(2**31 - 1)


def _compute_similarities(
    passages: DataFrame,
    items: StagedTable,
    weights: StagedTable,
    item_shingles: StagedTable,
    shingle_words: int,
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` between each passage and its item."""
    item_totals = stage(items.rows.select("item", "item_id", "item_total"))
    passage_shingles = (
        _count_shingles(passages, [*DOC_KEY, "item", "word"], shingle_words)
        .join(weights.lookup, "shingle", "left")
        .join(
            item_shingles.lookup.select("item", "shingle", "item_times"),
            ["item", "shingle"],
            "left",
        )
    )
    passage_totals = aggregate(
        passage_shingles,
        [*DOC_KEY, "item", "word"],
        shared="sum(nvl(weight, 0) * least(times, nvl(item_times, 0)))",
        total=f"sum(nvl(weight, {_shingle_weight_sql(items, '1')}) * times)",
    )
    return attach(passage_totals, item_totals, ["item"]).withColumn(
        "similarity", F.expr("shared / (total + item_total - shared)")
    )


def _count_shingles(
    df: DataFrame, keys: Sequence[str], shingle_words: int
) -> DataFrame:
    starts = df.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {shingle_words - 1}, 1))) AS first",
    )
    shingles = starts.selectExpr(
        *keys, f"array_join(slice(words, first, {shingle_words}), ' ') AS shingle"
    )
    return aggregate(shingles, [*keys, "shingle"], times="count(*)")
