"""Detect and mask personal data (PII) using strict regex patterns, supplemented by a span model.

The patterns match email addresses, IPv4 addresses, valid card numbers and international phone numbers. The model
covers what patterns cannot distinguish from ordinary text: local phone numbers, mistyped card numbers, obfuscated
email addresses, national ids, secrets, explicitly introduced names and street addresses.
"""

import re
from collections.abc import Callable, Iterator
from itertools import accumulate
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.documents import pack_rows, select_keyed_texts, unpack_rows
from hearthmart.llm.invented_entities import generate_examples
from hearthmart.llm.span_model import ENTITY_KINDS, Span, SpanModel, gate_excludes_spans
from hearthmart.operators.aggregates import aggregate
from hearthmart.runtime.workspace import stage

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_DETECTED_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)

# Email matching starts at the @ sign to avoid rescanning long words from every character.
_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``docs`` with a ``personal_data`` column of detected spans, sorted by kind and start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag. All
    pattern matches are kept, even when different kinds overlap; model spans are added unless a match contains them.
    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, without
    a shuffle. Extra columns pass through, and empty input gives an empty result.
    """

    @F.pandas_udf(_DETECTED_SPANS_SCHEMA)
    def find_spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_find_all_spans(text or "", model) for text in texts], dtype=object
        )

    return unpack_rows(
        pack_rows(docs).withColumn("found", find_spans("row.text")),
        personal_data="found",
    )


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with ``<kind>``, merging overlapping spans into one mask.

    Null texts stay null.
    """

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for span in sorted(
            _find_all_spans(text, model), key=lambda span: span["start"]
        ):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text, na_action="ignore")

    return docs.withColumn("text", mask("text"))


def fit_span_model(
    examples: DataFrame, *, examples_per_shard: int = 600, epochs: int = 3
) -> SpanModel:
    """Fit a model on the ``text`` and ``spans`` columns of ``examples``, ignoring rows where either is null.

    One model is trained per shard of about ``examples_per_shard`` rows, and the weights are averaged (Mann, McDonald,
    Mohri, Silberman and Walker: Efficient large-scale distributed training of conditional maximum entropy models,
    2009). Model size is independent of the number of examples. With no examples, the model detects nothing.

    If any span has neither a trigger nor a cue, gating is disabled and the model scores every token, which is slower.
    """

    def to_examples(data: pa.Table | pa.RecordBatch) -> list[tuple[str, list[Span]]]:
        return [
            (row["text"], [(s["kind"], s["start"], s["end"]) for s in row["spans"]])
            for row in data.to_pylist()
        ]

    def check_gate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "hides": [
                        any(
                            gate_excludes_spans(*example)
                            for example in to_examples(batch)
                        )
                    ]
                }
            )

    valid_examples = stage(examples.select("text", "spans").dropna().distinct())
    use_gate = (
        valid_examples.rows.mapInArrow(check_gate, "hides boolean")
        .where("hides")
        .count()
        == 0
    )
    n_shards = max(round(valid_examples.count / examples_per_shard), 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_model = SpanModel.blank(use_gate)
        shard_model.learn(to_examples(shard.sort_by("draw")), epochs)
        nonzero_indices = np.flatnonzero(shard_model.weights)
        return pa.table(
            {
                "cell": nonzero_indices,
                "weight": shard_model.weights.ravel()[nonzero_indices],
            }
        )

    sharded = valid_examples.rows.selectExpr(
        "*", "xxhash64(text, spans) AS draw", f"pmod(hash(text), {n_shards}) AS shard"
    )
    shard_weights = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell bigint, weight float")
    )
    mean_weights = aggregate(
        shard_weights, ["cell"], weight=f"sum(weight) / {n_shards}"
    ).toArrow()
    valid_examples.discard()
    model = SpanModel.blank(use_gate)
    model.weights.ravel()[mean_weights["cell"].to_numpy()] = mean_weights[
        "weight"
    ].to_numpy()
    return model


def build_synthetic_examples(
    docs: DataFrame, *, n_examples: int = 2400, sample_size: int = 100
) -> DataFrame:
    """Generate ``n_examples`` training examples for ``fit_span_model`` when a corpus has no labelled spans.

    Synthetic entities are inserted between words of the ``sample_size`` texts with the smallest hashes, so that the
    model learns the corpus's ordinary vocabulary. Empty input gives no examples.
    """
    sampled = (
        select_keyed_texts(docs)
        .sort("text_hash")
        .limit(sample_size)
        .select("text_hash", "text")
    )

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if texts := sorted(text for batch in batches for text in batch["text"]):
            examples = generate_examples(texts, n_examples)
            spans = [
                [dict(zip(("kind", "start", "end"), span)) for span in text_spans]
                for _, text_spans in examples
            ]
            yield pd.DataFrame({"text": [text for text, _ in examples], "spans": spans})

    return sampled.mapInPandas(generate, f"text string, spans {SPANS_SCHEMA}")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern, dropping those that fail validation."""
    spans = list(_find_email_spans(text))
    if any(map(text.__contains__, digits)):
        spans += _find_validated_spans("ip", _IP_PATTERN, text, _is_valid_ip)
        spans += _find_validated_spans("card", _CARD_PATTERN, text, _is_valid_card)
        spans += _find_validated_spans(
            "phone", _PHONE_PATTERN, text, lambda match: 8 <= len(_digits(match)) <= 15
        )
    return spans


def _find_all_spans(text: str, model: SpanModel) -> list[dict]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
    spans = [(*span, True) for span in pattern_spans]
    if model_spans := model.find(text):
        max_ends = [0, *accumulate((end for _, _, end in pattern_spans), max)]
        preceding_counts = np.searchsorted(
            [start for _, start, _ in pattern_spans],
            [start for _, start, _ in model_spans],
            "right",
        )
        spans += [
            (*span, False)
            for span, count in zip(model_spans, preceding_counts)
            if span[2] > max_ends[count]
        ]
    spans.sort(key=lambda span: (ENTITY_KINDS.index(span[0]), *span[1:3]))
    return [dict(zip(("kind", "start", "end", "by_pattern"), span)) for span in spans]


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_validated_spans(
    kind: str, pattern: re.Pattern, text: str, is_valid: Callable[[str], bool]
) -> list[Span]:
    return [
        (kind, *match.span()) for match in pattern.finditer(text) if is_valid(match[0])
    ]


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_valid_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_valid_card(match: str) -> bool:
    number = _digits(match)
    luhn_terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(number)))
    return (
        16 <= len(number) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )
