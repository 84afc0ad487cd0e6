"""Score text toxicity with a k-nearest-neighbours classifier over labeled examples.

Texts are represented as TF-IDF vectors over the words and stems associated with the toxic label; with the full
vocabulary, similarity would reflect topic and language instead. A single out-of-vocabulary (OOV) term represents all
other words, so non-toxic texts are similar to each other. Its weight grows with those words' TF-IDF norm, which
downweights incidental matches in long texts. A passage where toxic terms cluster significantly is also scored
separately, so a long text cannot dilute it. The nearest examples cast similarity-weighted votes, and the toxic vote
share is calibrated with Platt scaling (Platt, 1999) on examples held out from a trial fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.block_max import BlockMaxIndex, SparseRows
from hearthmart.llm.documents import (
    DOC_KEY,
    LOWERCASE_WORDS_SQL,
    join_to_documents,
    select_keyed_texts,
    unpack_rows,
)
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import attach
from hearthmart.operators.skew import join_groups
from hearthmart.runtime.workspace import StagedTable, stage

_OOV_TERM = 0
_CALIBRATION_FOLDS = 4
# Prior intercept and slope for converting the toxic vote share to log-odds.
_DEFAULT_CALIBRATION = np.array([-4.0, 8.0])
_SCORES_SCHEMA = (
    "doc_id bigint, text_hash bigint, toxicity double, toxic_terms array<string>, "
    "nearest_examples array<struct<doc_id: bigint, similarity: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier hyperparameters. The model stores a weight per selected term for up to ``max_examples`` texts."""

    neighbours: int = 10
    # Maximum number of labeled texts, sampled by text hash.
    max_examples: int = 20_000
    # Prefix length for stemming. Counting stems as well as words lets a few examples cover all forms of a word.
    stem_letters: int = 4
    # Feature selection thresholds: a term's frequency ratio in toxic versus clean texts, and its G statistic.
    min_lift: float = 20.0
    min_significance: float = 12.0
    # Weight of the OOV term. It is constant up to the median example's norm and grows proportionally beyond that.
    # It roughly matches the weight of one toxic term, so a single incidental match cannot decide the result.
    other_weight: float = 4.0
    # Exponent applied to a neighbour's similarity to get its vote weight.
    sharpness: float = 2.0


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``toxicity`` (0 to 1) and evidence (``toxic_terms``, ``nearest_examples``).

    ``examples`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1; other rows are ignored). Its IDs are only used to
    report evidence. Examples are deduplicated by text and given their mean label; those with identical vectors are
    merged into one neighbour. Ties between neighbours are broken by their terms. Document frequencies are computed
    over all of ``docs``.

    Null and empty texts score like any text without toxic terms. With no examples, every score is low. Texts are not
    truncated, duplicate rows count as one document, other columns are ignored, and empty input gives an empty result.
    """
    sample = _sample_examples(examples, settings.max_examples)
    vocabulary = _select_terms(sample, settings)
    term_names, in_final, in_trial = (
        vocabulary[name].to_numpy() for name in ("name", "in_final", "in_trial")
    )
    vocab_df = F.broadcast(
        docs.sparkSession.createDataFrame(vocabulary.select(["name", "term"]))
    )
    doc_terms = stage(_count_terms(select_keyed_texts(docs), vocab_df, settings))
    term_doc_freqs = (
        doc_terms.rows.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .count()
        .toArrow()
    )
    idf = np.full(len(term_names), np.log(1 + doc_terms.count) + 1)
    idf[term_doc_freqs["term"].to_numpy()] -= np.log(
        1 + term_doc_freqs["count"].to_numpy()
    )
    idf[_OOV_TERM] = settings.other_weight
    doc_freqs = _compute_document_frequencies(docs, doc_terms)
    doc_features = stage(
        _with_squared_norm(
            doc_terms.rows, select_keyed_texts(docs), doc_freqs, doc_terms.count
        )
    )
    sample_features = _with_squared_norm(
        _count_terms(sample.rows, vocab_df, settings),
        sample.rows,
        doc_freqs,
        doc_terms.count,
    )
    labeled = join_groups(sample_features, sample.rows.drop("text"), DOC_KEY).toArrow()
    for table in (sample, doc_terms, doc_freqs):
        table.discard()

    is_word = np.array([name[-1:] not in ("", "*") for name in term_names])
    is_holdout = labeled["left_out"].to_numpy()
    trial_index = _ExampleIndex(
        labeled.filter(~is_holdout), idf * in_trial, is_word, settings
    )
    holdout_shares, _ = trial_index.vote(labeled.filter(is_holdout))
    intercept, slope = _calibrate(
        holdout_shares, labeled["toxic"].to_numpy()[is_holdout]
    )
    final_index = _ExampleIndex(labeled, idf * in_final, is_word, settings)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vote_shares, nearest = final_index.vote(pa.table(batch))
            vectors = final_index.vectors(pa.table(batch))
            toxic_terms = pa.array(
                term_names[vectors.terms[vectors.terms != _OOV_TERM]], pa.string()
            )
            score_columns = {
                "toxicity": 1 / (1 + np.exp(-intercept - slope * vote_shares)),
                "toxic_terms": pa.ListArray.from_arrays(
                    vectors.bounds - np.arange(len(batch) + 1), toxic_terms
                ),
                "nearest_examples": nearest,
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | score_columns
            )

    return doc_features.rows.mapInArrow(score_batches, _SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    toxic_keys = stage(
        score_toxicity(docs, examples, settings)
        .filter(F.col("toxicity") >= threshold)
        .select(*DOC_KEY)
    )
    return unpack_rows(join_to_documents(docs, toxic_keys.lookup, "left_anti"))


class _ExampleIndex:
    """A nearest-neighbour index of deduplicated example vectors. Terms with an ``idf`` of 0 are excluded."""

    def __init__(
        self,
        labeled: pa.Table,
        idf: np.ndarray,
        is_word: np.ndarray,
        settings: ToxicitySettings,
    ):
        self._idf = idf
        self._is_word = is_word
        self._settings = settings
        self._usual_mass, self._usual_words = (
            max(np.median(labeled[name].to_pylist() or [0]), 1)
            for name in ("mass", "n_words")
        )
        labeled = labeled.sort_by("text_hash")
        dedup_keys = np.empty(len(labeled), object)
        vectors = self.vectors(labeled)
        for row, (start, stop) in enumerate(pairwise(vectors.bounds)):
            dedup_keys[row] = tuple(vectors.terms[start:stop].tolist()), tuple(
                vectors.weights[start:stop].tolist()
            )
        _, first_rows, group_ids, self._sizes = np.unique(dedup_keys, True, True, True)
        self._toxic_shares = (
            np.bincount(group_ids, labeled["toxic"].to_numpy(), len(first_rows))
            / self._sizes
        )
        self._ids = labeled["doc_id"].take(first_rows).combine_chunks()
        self._index = BlockMaxIndex(self.vectors(labeled.take(first_rows)), len(idf))

    def vectors(self, features: pa.Table) -> SparseRows:
        """Build L2-normalized TF-IDF vectors with log-scaled term frequencies."""
        term_lists = features["terms"].combine_chunks()
        rows, terms = (
            np.repeat(
                np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
            ),
            term_lists.flatten().to_numpy(),
        )
        weights = (
            1 + np.log(features["counts"].combine_chunks().flatten().to_numpy())
        ) * self._idf[terms]
        oov_sq_norm = features["mass"].to_numpy() - np.bincount(
            rows, weights**2 * self._is_word[terms], len(term_lists)
        )
        weights[terms == _OOV_TERM] *= np.sqrt(
            np.maximum(oov_sq_norm / self._usual_mass, 1)
        )
        rows, terms, weights = (
            column[weights > 0] for column in (rows, terms, weights)
        )
        norms = np.sqrt(np.bincount(rows, weights**2))
        return SparseRows(
            np.searchsorted(rows, np.arange(len(term_lists) + 1)),
            terms,
            weights / norms[rows],
        )

    def vote(self, features: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxic vote share and neighbours of each text, or of its toxic-term cluster if that scores higher."""
        shares, nearest = self._poll(features)
        long_rows = np.flatnonzero(features["n_words"].to_numpy() > self._usual_words)
        candidates = zip(
            long_rows, map(self._crowded_passage, features.take(long_rows).to_pylist())
        )
        if passages := {row: passage for row, passage in candidates if passage}:
            rows = np.array(list(passages))
            indices = np.arange(len(shares))
            passage_shares, passage_nearest = self._poll(
                pa.Table.from_pylist(list(passages.values()))
            )
            more_toxic = np.flatnonzero(passage_shares > shares[rows])
            indices[rows[more_toxic]] = len(shares) + more_toxic
            return np.append(shares, passage_shares)[indices], pa.concat_arrays(
                [nearest, passage_nearest]
            ).take(indices)
        return shares, nearest

    def _crowded_passage(self, doc: dict) -> dict | None:
        """Return features for the passage with the most significant cluster of toxic terms, if there is one.

        Passages are limited to the length of the median example.
        """
        term_positions = {
            term: np.array(pos)
            for term, pos in zip(doc["terms"][1:], doc["places"][1:])
            if self._idf[term]
        }
        positions = np.unique(np.concatenate([[], *term_positions.values()]))
        min_log_expected, bounds, log_combinations = (
            -self._settings.min_significance / 2,
            None,
            np.log(max(len(positions), 1)),
        )
        for size in range(2, len(positions) + 1):
            spans = positions[size - 1 :] - positions[: 1 - size]
            start = spans.argmin()
            if spans[start] >= self._usual_words:
                break
            # Expected number of equally tight clusters of this size if positions were uniformly random.
            log_combinations += np.log((len(positions) - size + 1) / size)
            log_expected = (
                log_combinations
                + np.log(size)
                + (size - 1) * np.log(spans[start] / doc["n_words"])
            )
            if log_expected < min_log_expected:
                min_log_expected, bounds = log_expected, (
                    positions[start],
                    positions[start + size - 1],
                )
        if bounds is None:
            return None
        passage_counts = {
            term: int(((bounds[0] <= pos) & (pos <= bounds[1])).sum())
            for term, pos in term_positions.items()
        }
        counts = {_OOV_TERM: 1} | {
            term: count for term, count in passage_counts.items() if count
        }
        return {
            "terms": list(counts),
            "counts": list(counts.values()),
            "mass": self._usual_mass,
        }

    def _poll(self, features: pa.Table) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxic vote share and voting neighbours. A vector counts towards k once per example."""
        k = self._settings.neighbours
        rows, similarity = self._index.search(self.vectors(features), k)
        group_sizes = np.append(self._sizes, 0)[rows]
        toxic_shares = np.append(self._toxic_shares, 0)[rows]
        vote_counts = np.diff(
            np.minimum(np.cumsum(group_sizes, axis=1), k), axis=1, prepend=0
        )
        weights = vote_counts * similarity**self._settings.sharpness
        in_top_k = vote_counts > 0
        nearest = pa.StructArray.from_arrays(
            [
                self._ids.take(rows[in_top_k]),
                similarity[in_top_k],
                toxic_shares[in_top_k],
            ],
            ["doc_id", "similarity", "toxic_share"],
        )
        vote_shares = (weights * toxic_shares).sum(axis=1) / np.maximum(
            weights.sum(axis=1), np.finfo(float).tiny
        )
        return vote_shares, pa.ListArray.from_arrays(
            np.append(0, np.cumsum(in_top_k.sum(axis=1))), nearest
        )


def _sample_examples(examples: DataFrame, max_examples: int) -> StagedTable:
    """Sample the distinct labeled texts with the smallest hashes, flagging the calibration holdout as ``left_out``."""
    labeled_df = select_keyed_texts(
        examples.filter("toxic IN (0, 1)"), "double(toxic) AS toxic"
    )
    (max_hash,) = (
        labeled_df.select("text_hash")
        .distinct()
        .sort("text_hash")
        .limit(max_examples)
        .groupBy()
        .max()
        .first()
    )
    sampled_df = labeled_df.filter(F.col("text_hash") <= F.lit(max_hash))
    return stage(
        aggregate(
            sampled_df, ["text_hash", "text"], doc_id="min(doc_id)", toxic="avg(toxic)"
        ).withColumn("left_out", F.expr(f"text_hash % {_CALIBRATION_FOLDS} = 0")),
        **_class_counts_sql(),
    )


def _class_counts_sql() -> dict[str, str]:
    """Return SQL aggregates that count the toxic and clean training examples for the final and trial fits."""
    return {
        f"{fit}_{label}": f"nvl(sum(IF({predicate}, {weight}, 0)), 0)"
        for fit, predicate in (("final", "true"), ("trial", "NOT left_out"))
        for label, weight in (("toxic", "toxic"), ("clean", "1 - toxic"))
    }


def _select_terms(sample: StagedTable, settings: ToxicitySettings) -> pa.Table:
    """Select terms by lift and G-test, returning each ``name``, ``term`` ID, and ``in_final`` and ``in_trial`` flags."""

    def g_statistic_sql(fit: str) -> str:
        n_toxic, n_clean = (
            f"{sample.metrics[f'{fit}_{label}']!r}D" for label in ("toxic", "clean")
        )
        toxic_hits = f"{fit}_toxic"
        clean_hits = f"{fit}_clean"
        cells = (
            toxic_hits,
            clean_hits,
            f"{n_toxic} - {toxic_hits}",
            f"{n_clean} - {clean_hits}",
            f"{n_toxic} + {n_clean}",
        )
        margins = (
            n_toxic,
            n_clean,
            f"{toxic_hits} + {clean_hits}",
            f"{n_toxic} + {n_clean} - {toxic_hits} - {clean_hits}",
        )
        cell_sum, margin_sum = (
            " + ".join(f"nvl(({n}) * ln({n}), 0)" for n in counts)
            for counts in (cells, margins)
        )
        exceeds_min_lift = (
            f"{toxic_hits} * {n_clean} > {settings.min_lift} * {clean_hits} * {n_toxic}"
        )
        return f"IF({exceeds_min_lift}, round(2 * ({cell_sum} - ({margin_sum})), 6), 0) AS {fit}"

    terms_df = sample.rows.selectExpr(
        "toxic", "left_out", f"array_distinct({LOWERCASE_WORDS_SQL}) AS words"
    ).selectExpr(
        "toxic",
        "left_out",
        f"explode(array_union(words, transform(words, word -> {_stem_sql(settings)}))) AS name",
    )
    counts_df = aggregate(terms_df, ["name"], **_class_counts_sql())
    scored_df = counts_df.selectExpr(
        "name", g_statistic_sql("final"), g_statistic_sql("trial")
    )
    significant_terms = stage(
        scored_df.filter(f"greatest(final, trial) >= {settings.min_significance}")
    )
    final_vocab, trial_vocab = (
        {"": None}
        | dict.fromkeys(
            significant_terms.rows.filter(F.col(fit) >= settings.min_significance)
            .sort(F.desc(fit), "name")
            .toArrow()["name"]
            .to_pylist()
        )
        for fit in ("final", "trial")
    )
    significant_terms.discard()
    terms = enumerate(final_vocab | trial_vocab)
    return pa.Table.from_pylist(
        [
            {
                "name": name,
                "term": term,
                "in_final": name in final_vocab,
                "in_trial": name in trial_vocab,
            }
            for term, name in terms
        ]
    )


def _stem_sql(settings: ToxicitySettings) -> str:
    return f"concat(left(word, {settings.stem_letters}), '*')"


def _count_terms(
    texts_df: DataFrame, vocab_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return one row per document with sorted ``terms``, their ``counts`` and positions (``places``), and ``n_words``.

    An empty token is appended to each text to represent the OOV term. Its count gives ``listings``, the number of
    input rows for the document.
    """
    matched_df = (
        texts_df.selectExpr(
            *DOC_KEY,
            f"posexplode(array_append({LOWERCASE_WORDS_SQL}, '')) AS (place, word)",
        )
        .selectExpr(
            *DOC_KEY, "place", f"explode(array(word, {_stem_sql(settings)})) AS name"
        )
        .join(vocab_df, "name")
    )
    counts_df = aggregate(
        matched_df, [*DOC_KEY, "term"], count="count(*)", places="collect_set(place)"
    )
    return aggregate(
        counts_df,
        DOC_KEY,
        found="sort_array(collect_list(struct(term, count, places)))",
    ).selectExpr(
        *DOC_KEY,
        "found.term AS terms",
        "transform(found.places, places -> size(places)) AS counts",
        "found.places AS places",
        "found[0].places[0] AS n_words",
        "found[0].count AS listings",
    )


def _count_words(texts_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each row's distinct ``word`` hashes with their ``count``. Sorting within the row avoids a shuffle."""
    run_ends_sql = "filter(transform(words, (word, at) -> IF(word <=> get(words, at + 1), 0, at + 1)), stop -> stop > 0)"
    return (
        texts_df.selectExpr(
            *keep_cols,
            f"sort_array(transform({LOWERCASE_WORDS_SQL}, word -> xxhash64(word))) AS words",
        )
        .selectExpr("*", f"{run_ends_sql} AS stops")
        .selectExpr("*", "posexplode_outer(stops) AS (run, stop)")
        .selectExpr(
            *keep_cols,
            "get(words, stop - 1) AS word",
            "stop - nvl(get(stops, run - 1), 0) AS count",
        )
    )


def _compute_document_frequencies(
    docs: DataFrame, doc_terms: StagedTable
) -> StagedTable:
    """Compute the document frequency of each ``word`` that appears in more than one document."""
    duplicates = stage(
        doc_terms.rows.filter("listings > 1").select(*DOC_KEY, "listings")
    )
    weighted_df = join_to_documents(docs, duplicates.lookup).selectExpr(
        "row.text AS text", "1 / nvl(listings, 1) AS part"
    )
    freqs_df = aggregate(
        _count_words(weighted_df, "part"), ["word"], n_docs="bigint(round(sum(part)))"
    )
    doc_freqs = stage(freqs_df.filter("n_docs > 1"))
    duplicates.discard()
    return doc_freqs


def _with_squared_norm(
    terms_df: DataFrame, texts_df: DataFrame, doc_freqs: StagedTable, n_docs: int
) -> DataFrame:
    """Add ``mass``, the squared TF-IDF norm over all words. It is summed as integers to keep it deterministic."""
    tfidf_sql = f"(1 + ln(count)) * (1 + ln({1 + n_docs} / (1 + nvl(n_docs, 1))))"
    words_df = attach(_count_words(texts_df, *DOC_KEY), doc_freqs, ["word"], "left")
    norms_df = aggregate(
        words_df, DOC_KEY, mass=f"nvl(sum(bigint(1000 * pow({tfidf_sql}, 2))), 0)"
    )
    return join_groups(terms_df, norms_df, DOC_KEY).withColumn(
        "mass", F.expr("mass / listings / 1000")
    )


def _calibrate(
    vote_shares: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit a logistic regression of labels on vote shares, L2-regularized towards the default calibration."""
    design = np.column_stack([np.ones(len(vote_shares)), vote_shares])
    coefs = _DEFAULT_CALIBRATION
    # Using an upper bound on the Hessian guarantees that every step improves the fit.
    hessian_bound = design.T @ design / 4 + l2_penalty * np.eye(2)
    while True:
        residuals = labels - 1 / (1 + np.exp(-design @ coefs))
        step = np.linalg.solve(
            hessian_bound,
            design.T @ residuals - l2_penalty * (coefs - _DEFAULT_CALIBRATION),
        )
        coefs = coefs + step
        if np.abs(step).max() < 1e-4:
            return coefs
