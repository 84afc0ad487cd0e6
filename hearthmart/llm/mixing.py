"""Mix sources to target weights with weighted fair queueing, using only Spark SQL.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its source's
cumulative token count up to and including it, divided by the source's target (Demers, Keshav and Shenker: Analysis
and simulation of a fair queueing algorithm, 1989). The queues are merged by finish time and truncated at the token
budget, so every prefix of the mix also has the target proportions.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.cumulative import with_running_aggregates
from hearthmart.llm.documents import (
    DOC_KEY,
    TOKEN_PATTERN,
    join_to_deduplicated_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.skew import join_groups
from hearthmart.runtime.limits import shuffle_partitions, task_limit
from hearthmart.runtime.workspace import StagedTable, stage

_DOCUMENT_COLUMNS = (*DOC_KEY, "source", "size", "n_rows")
_TOKEN_END_PATTERN = r"r'(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])'"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix. Contains no document text."""

    # One row per document: DOC_KEY, source, size in tokens, and the source_size and target of its source.
    sizes: DataFrame
    # One row per document occurrence, with its epoch, the n_tokens sampled and its token_offset in the mix.
    schedule: StagedTable

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of tokens sampled from each document across all epochs."""
        tokens_taken = aggregate(
            self.schedule.rows, [*DOC_KEY, "source"], taken="sum(n_tokens)"
        )
        return join_groups(
            self.sizes, tokens_taken, [*DOC_KEY, "source"], "left"
        ).fillna(0, "taken")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return one ``docs`` row per occurrence, sorted by ``token_offset``, with ``epoch`` and ``n_tokens``."""
        remainder_expr = (
            f"element_at(split(row.text, {_TOKEN_END_PATTERN}, int(n_tokens) + 1), -1)"
        )
        return unpack_rows(
            join_to_deduplicated_documents(
                docs, self.schedule.lookup, "row.source <=> source"
            ).sort("token_offset"),
            text=f"IF(n_tokens = size, row.text, left(row.text, length(row.text) - length({remainder_expr})))",
            epoch="epoch",
            n_tokens="n_tokens",
            token_offset="token_offset",
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the token count of ``docs``, given a ``weight`` per ``source`` in ``weights``.

    Tokens are delimited by ASCII whitespace. Targets are proportional to the weights but capped at ``max_epochs``
    times the source size; the excess is redistributed to the other sources by weight. Each source contributes its
    target, rounded to whole tokens, and the document that crosses that quota is truncated.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, nor do null or empty
    texts. Rows with the same id, text and source count as one document. The order depends only on those columns and
    ``seed``, with finish-time ties broken by source, so the result is deterministic. Empty input gives an empty mix.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    token_counts = select_keyed_texts(docs, "source").selectExpr(
        *DOC_KEY, "source", f"bigint(regexp_count(text, {TOKEN_PATTERN})) AS size"
    )
    sizes = stage(
        aggregate(token_counts, token_counts.columns, n_rows="count(*)"),
        tokens="nvl(sum(size), 0)",
    )
    targets = _compute_source_targets(
        sizes.rows, weights, share * sizes.metrics["tokens"], max_epochs
    )
    sizes_with_targets = join_groups(sizes.rows, targets.lookup, ["source"])
    rows_per_range = min(
        task_limit(docs), ceil((sizes.count + 1) / (8 * shuffle_partitions(docs)))
    )
    queued = stage(_with_finish_times(sizes_with_targets, rows_per_range, seed))
    # Tokens are uniform over virtual time, so equal-width intervals give balanced ranges without sampling.
    range_expr = f"floor(finish * {ceil(queued.count / rows_per_range)})"
    running_totals = with_running_aggregates(
        queued.rows, [], ["finish", "source"], ranges=range_expr, served="n_tokens"
    )
    schedule = stage(
        running_totals.filter(F.col("served") <= targets.metrics["budget"]).selectExpr(
            *_DOCUMENT_COLUMNS, "epoch", "n_tokens", "served - n_tokens AS token_offset"
        )
    )
    queued.discard()
    return MixPlan(
        sizes_with_targets.select(*DOC_KEY, "source", "size", "source_size", "target"),
        schedule,
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> StagedTable:
    """Compute each source's ``target`` and rounded ``quota`` by water-filling up to the per-source caps."""
    totals = aggregate(sizes, ["source"], source_size="sum(size)", n_docs="count(*)")
    weighted = join_groups(
        totals,
        aggregate(weights, ["source"], weight="max(double(weight))"),
        ["source"],
        "left",
    )
    limits = {
        "weight": F.expr("greatest(nanvl(weight, 0), 0)"),
        "most": F.col("source_size") * max_epochs,
    }
    sources = stage(weighted.withColumns(limits))
    tokens_per_weight = 0.0
    while True:
        flagged = sources.rows.withColumn(
            "is_full", F.col("most") <= F.col("weight") * tokens_per_weight
        )
        capped_tokens, uncapped_weight = flagged.selectExpr(
            "sum(IF(is_full, most, 0))", "sum(IF(is_full, 0, weight))"
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
    target_expr = f"least(most, weight * {tokens_per_weight!r}D) AS target"
    targets = sources.rows.selectExpr(
        "source", "source_size", "n_docs", target_expr, "bigint(rint(target)) AS quota"
    )
    staged = stage(targets, budget="nvl(sum(quota), 0)")
    sources.discard()
    return staged


def _with_finish_times(
    sizes_with_targets: DataFrame, rows_per_range: int, seed: int
) -> DataFrame:
    """Return one row per document and started epoch, with a ``finish`` time that reaches 1 at the source's quota."""
    random_expr = f"shiftrightunsigned(xxhash64({seed}, epoch, doc_id, text_hash), 24) / {1 << 40}D"
    doc_epochs = (
        sizes_with_targets.filter("size > 0 AND quota > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "quota",
            "n_docs",
            "epoch",
            f"epoch + {random_expr} AS turn",
        )
    )
    range_expr = f"floor(turn * ceil(n_docs / {rows_per_range}))"
    queued = with_running_aggregates(
        doc_epochs, ["source"], ["turn", *DOC_KEY], ranges=range_expr, through="size"
    )
    end_offset_expr = "IF(through - size < quota, least(through, quota), through)"
    return queued.selectExpr(
        *_DOCUMENT_COLUMNS,
        "epoch",
        f"{end_offset_expr} - (through - size) AS n_tokens",
        f"{end_offset_expr} / quota AS finish",
    )
