"""A semi-Markov conditional random field that segments text into entities and non-entity tokens.

See Sarawagi and Cohen: Semi-Markov conditional random fields for information extraction, 2004. A segment is scored
using hashed features of its span and context, plus the label of the previous segment. Entities have a maximum token
count and cannot cross lines. A gated model also requires them to contain or closely follow a trigger: a digit, an at
sign, an access key prefix, or a cue phrase for a name or password. Text far from any trigger then has only one
possible segmentation and is never tokenised. An ungated model scores every segment of every line.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np

ENTITY_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "secret",
    "name",
    "address",
)
MAX_ENTITY_TOKENS = 16

# An entity's kind, start and exclusive end. Offsets are in code points.
Span = tuple[str, int, int]

# Label 0 marks a token outside any entity. The first _NUM_LABELS rows of the weights are the transition matrix.
_NUM_LABELS = len(ENTITY_KINDS) + 1
_FEATURE_BITS = 17
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_LINE_PATTERN = re.compile(r"\S.*")
# AWS access key IDs may contain no digits, so their prefix is a separate trigger.
_AWS_KEY_PREFIX = "AKIA"
_TRIGGERS = (*"0123456789@", "[at]", "(at)", _AWS_KEY_PREFIX)
_TRIGGER_PATTERN = re.compile("|".join(map(re.escape, _TRIGGERS)))
# Titles and phrases that precede a person's name.
_NAME_CUES = (
    "Mr.",
    "Mrs.",
    "Ms.",
    "Dr.",
    "Prof.",
    "Dear ",
    "name is ",
    "Name:",
    "signed by ",
    "Regards,",
)
# Phrases that precede a password, which may be any word.
_SECRET_CUES = ("password:", "password=", "password =", "Password:")
_CUES = _NAME_CUES + _SECRET_CUES
_MAX_CUE_DISTANCE = 2
_CONTEXT_TOKENS = 3
# Matches the rest of the current word, plus enough words on the same line to cover an entity and its context.
_CONTEXT_WINDOW_PATTERN = re.compile(
    rf"(\S*)(?:[^\S\n]++\S+){{0,{MAX_ENTITY_TOKENS + _CONTEXT_TOKENS}}}"
)
_TOKENS_PER_BATCH = 512


class Passage:
    """Consecutive tokens within a line. Segment ``[t, d]`` is the ``d + 1`` tokens ending at token ``t``, inclusive."""

    def __init__(
        self,
        text: str,
        start: int,
        end: int,
        triggers: Sequence[int],
        cues: Sequence[int],
    ):
        matches = list(_TOKEN_PATTERN.finditer(text, start, end))
        words = [match[0] for match in matches]
        self.starts, self.ends = np.array([match.span() for match in matches]).T
        no_space_before = np.append(False, self.starts[1:] == self.ends[:-1])
        digit_counts = [
            0 if word.isalpha() else sum(map(str.isdigit, word)) for word in words
        ]
        classes, shapes = np.array(
            [_get_token_shape(word, count) for word, count in zip(words, digit_counts)],
            np.uint64,
        ).T
        word_hashes = np.uint64(
            [
                0 if count else crc32(word.lower().encode())
                for word, count in zip(words, digit_counts)
            ]
        )
        # Pad the arrays so that context lookups stay in bounds for every segment.
        self._classes, self._shapes, self._words = (
            np.concatenate(
                [column, np.zeros(MAX_ENTITY_TOKENS + _CONTEXT_TOKENS, np.uint64)]
            )
            for column in (
                2 * classes + no_space_before,
                2 * shapes + no_space_before,
                word_hashes,
            )
        )
        trigger_counts = np.bincount(
            np.searchsorted(self.ends, triggers, "right"), minlength=len(words)
        )
        self._digits, self._spaces, self._triggers = (
            np.append(0, np.cumsum(x))
            for x in (digit_counts, ~no_space_before, trigger_counts)
        )
        tokens_after_cue = np.searchsorted(self.starts, cues)[:, None] + np.arange(
            _MAX_CUE_DISTANCE
        )
        self._announced = np.isin(np.arange(len(words)), tokens_after_cue)

    def candidates(self, token_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the candidate entity segments ending in ``token_slice``, and a feature row for each."""
        last = np.arange(*token_slice.indices(len(self.starts)))[:, None]
        first = last - np.arange(MAX_ENTITY_TOKENS)
        clipped_first = np.maximum(first, 0)
        mask = (first >= 0) & (
            (self._triggers[last + 1] > self._triggers[clipped_first])
            | self._announced[clipped_first]
        )
        powers = np.cumprod(np.full(MAX_ENTITY_TOKENS, 0x100000001B3, np.uint64))
        class_hash, shape_hash = (
            np.cumsum(x[first] * powers, axis=1)[mask]
            for x in (self._classes, self._shapes)
        )
        first, last = first[mask], np.broadcast_to(last, mask.shape)[mask]
        digit_counts = np.minimum(self._digits[last + 1] - self._digits[first], 24)
        space_counts = self._spaces[last + 1] - self._spaces[first + 1]
        words = self._words
        classes = self._classes
        shapes = self._shapes
        features = [
            (last - first,),
            (space_counts,),
            (class_hash,),
            (shape_hash,),
            (digit_counts, space_counts),
            (shapes[first] >> 1, shapes[last]),
            (classes[first - 1], classes[first]),
            (classes[last], classes[last + 1]),
            (words[first],),
            (words[last],),
            (words[last], classes[first] >> 1),
            (words[last - 1], words[first + 1], last - first),
            *(
                (words[first - offset], classes[first] >> 1)
                for offset in range(1, _CONTEXT_TOKENS + 1)
            ),
        ]
        return mask, np.column_stack(
            [
                _hash_features(feature_id, parts)
                for feature_id, parts in enumerate(features)
            ]
        )


def extract_passages(text: str, gated: bool = True) -> Iterator[Passage]:
    """Yield the passages of ``text`` that may contain an entity, with enough context to compute all features."""
    if not gated:
        for line in _LINE_PATTERN.finditer(text):
            token_starts = [
                token.start() for token in _TOKEN_PATTERN.finditer(text, *line.span())
            ]
            yield Passage(text, *line.span(), token_starts, [])
        return
    triggers = (
        [match.start() for match in _TRIGGER_PATTERN.finditer(text)]
        if any(map(text.__contains__, _TRIGGERS))
        else []
    )
    cues = sorted(
        match.end()
        for cue in _CUES
        if cue in text
        for match in re.finditer(re.escape(cue), text)
    )
    windows: list[list[int]] = []
    reversed_text = text[::-1] if triggers or cues else ""
    word_end = -1
    for offset in sorted(triggers + cues):
        if offset > word_end:
            start = (
                len(text)
                - _CONTEXT_WINDOW_PATTERN.match(reversed_text, len(text) - offset).end()
            )
            right_context = _CONTEXT_WINDOW_PATTERN.match(text, offset)
            word_end = right_context.end(1)
            if windows and start <= windows[-1][1]:
                windows[-1][1] = right_context.end()
            else:
                windows.append([start, right_context.end()])
    for start, end in windows:
        window_offsets = (
            offsets[bisect_left(offsets, start) : bisect_right(offsets, end)]
            for offsets in (triggers, cues)
        )
        yield Passage(text, start, end, *window_offsets)


def gate_excludes_spans(text: str, spans: Sequence[Span]) -> bool:
    """Return whether any of ``spans`` can only be learned and detected by an ungated model."""

    def count_learnable_spans(gated: bool) -> int:
        return sum(
            _build_training_instance(passage, spans)[2][:, 1:].sum()
            for passage in extract_passages(text, gated)
        )

    return bool(spans and count_learnable_spans(True) < count_learnable_spans(False))


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF. ``weights`` holds the transition matrix, then one row of label weights per hashed feature."""

    weights: np.ndarray
    gated: bool = True

    @classmethod
    def blank(cls, gated: bool = True) -> "SpanModel":
        """Create a zero-initialised model, which predicts no entities."""
        return cls(
            np.zeros((_NUM_LABELS + (1 << _FEATURE_BITS), _NUM_LABELS), np.float32),
            gated,
        )

    def find(self, text: str) -> list[Span]:
        """Return the entities in the highest-scoring segmentation.

        Ties favour the non-entity label, then the earliest kind in ``ENTITY_KINDS``, then the shortest span.
        """
        return [
            span
            for passage in extract_passages(text, self.gated)
            for span in self._decode(passage)
        ]

    def learn(
        self,
        examples: Iterable[tuple[str, Sequence[Span]]],
        epochs: int,
        learning_rate: float = 0.3,
    ) -> None:
        """Train in place, maximising the likelihood of the labelled spans by stochastic gradient ascent.

        Spans that are not candidate segments are treated as unlabelled.
        """
        instances = [
            _build_training_instance(passage, spans)
            for text, spans in examples
            for passage in extract_passages(text, self.gated)
        ]
        for epoch in range(epochs):
            for mask, features, segments, transitions in instances:
                expected_segments, expected_transitions = self._marginals(
                    self._scores(mask, features)
                )
                updates = (
                    learning_rate / (1 + epoch) * (segments - expected_segments[mask])
                )
                is_significant = np.abs(updates[:, 1:]).max(axis=1, initial=0) > 1e-5
                np.add.at(
                    self.weights,
                    features[is_significant],
                    updates[is_significant, None].astype(np.float32),
                )
                self.weights[:_NUM_LABELS] += (
                    learning_rate
                    / (1 + epoch)
                    / len(mask)
                    * (transitions - expected_transitions)
                )

    def _scores(self, mask: np.ndarray, features: np.ndarray) -> np.ndarray:
        scores = np.full((*mask.shape, _NUM_LABELS), -np.inf)
        scores[mask] = self.weights[features].sum(axis=1)
        scores[:, 0, 0], scores[:, 1:, 0] = 0, -np.inf
        return scores

    def _decode(self, passage: Passage) -> list[Span]:
        n_tokens = len(passage.starts)
        transitions = self.weights[:_NUM_LABELS]
        # Viterbi table: row ``n_tokens - t`` holds the best score of the first t tokens plus a transition to each label.
        prefix_scores = np.zeros((n_tokens + MAX_ENTITY_TOKENS, _NUM_LABELS))
        best_scores = np.zeros(_NUM_LABELS)
        prefix_scores[n_tokens] = transitions[0]
        lengths, backpointers = np.zeros((2, n_tokens + 1, _NUM_LABELS), np.int8)
        for offset in range(0, n_tokens, _TOKENS_PER_BATCH):
            scores = self._scores(
                *passage.candidates(slice(offset, offset + _TOKENS_PER_BATCH))
            )
            for t, segment_scores in enumerate(scores, offset):
                path_scores = (
                    segment_scores
                    + prefix_scores[n_tokens - t : n_tokens - t + MAX_ENTITY_TOKENS]
                )
                lengths[t + 1], best_scores = path_scores.argmax(
                    axis=0
                ) + 1, path_scores.max(axis=0)
                next_scores = best_scores[:, None] + transitions
                backpointers[t + 1], prefix_scores[n_tokens - t - 1] = (
                    next_scores.argmax(axis=0),
                    next_scores.max(axis=0),
                )
        spans = []
        stop = n_tokens
        label = int(best_scores.argmax())
        while stop:
            start = stop - int(lengths[stop, label])
            if label:
                spans.append(
                    (
                        ENTITY_KINDS[label - 1],
                        int(passage.starts[start]),
                        int(passage.ends[stop - 1]),
                    )
                )
            stop = start
            label = int(backpointers[start, label])
        return spans[::-1]

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute labelled segment probabilities and expected transition counts with the forward-backward algorithm."""
        n_tokens = len(scores)
        transitions = self.weights[:_NUM_LABELS].astype(float)
        logsumexp = np.logaddexp.reduce
        prefix_scores, suffix_scores = np.full(
            (2, n_tokens + MAX_ENTITY_TOKENS, _NUM_LABELS), -np.inf
        )
        forward = np.full((n_tokens + 1, _NUM_LABELS), -np.inf)
        backward = np.zeros((n_tokens + 1, _NUM_LABELS))
        forward[0, 0] = 0
        for t in range(n_tokens):
            prefix_scores[n_tokens - t] = logsumexp(forward[t, :, None] + transitions)
            forward[t + 1] = logsumexp(
                scores[t]
                + prefix_scores[n_tokens - t : n_tokens - t + MAX_ENTITY_TOKENS]
            )
        for t in reversed(range(n_tokens)):
            start_scores = suffix_scores[
                n_tokens - t : n_tokens - t + MAX_ENTITY_TOKENS
            ]
            np.logaddexp(start_scores, scores[t] + backward[t + 1], out=start_scores)
            backward[t] = logsumexp(transitions + start_scores[0], axis=1)
        log_z = logsumexp(forward[n_tokens])
        rows = n_tokens - np.arange(n_tokens)
        segment_scores = (
            prefix_scores[rows[:, None] + np.arange(MAX_ENTITY_TOKENS)]
            + scores
            + backward[1:, None]
        )
        transition_scores = (
            forward[:-1, :, None] + transitions + suffix_scores[rows, None]
        )
        return np.exp(segment_scores - log_z), np.exp(transition_scores - log_z).sum(
            axis=0
        )


def _build_training_instance(
    passage: Passage, spans: Sequence[Span]
) -> tuple[np.ndarray, ...]:
    """Return a passage's candidate mask and features, with its ground-truth segments and transition counts."""
    mask, features = passage.candidates(slice(None))
    token_by_end = {end: t for t, end in enumerate(passage.ends.tolist())}
    entities = {
        start: (ENTITY_KINDS.index(kind) + 1, token_by_end[end])
        for kind, start, end in spans
        if end in token_by_end
    }
    segments = np.zeros((*mask.shape, _NUM_LABELS), bool)
    transitions = np.zeros((_NUM_LABELS, _NUM_LABELS))
    t, labels = 0, [0]
    while t < len(mask):
        label, last = entities.get(passage.starts[t], (0, t))
        if not (0 <= last - t < MAX_ENTITY_TOKENS and mask[last, last - t]):
            label, last = 0, t
        segments[last, last - t, label] = True
        labels.append(label)
        t = last + 1
    for label_pair in pairwise(labels):
        transitions[label_pair] += 1
    return mask, features, segments[mask], transitions


def _get_token_shape(word: str, digit_count: int) -> tuple[int, int]:
    """Return a token's class and shape.

    The shape combines the class with the token's length: exact (up to 24) for numbers, bucketed for alphanumerics.
    """
    if not word.isalnum():
        return 8 + ord(word), 8 + ord(word) << 8
    if not digit_count and not word.startswith(_AWS_KEY_PREFIX):
        case_class = 1 if word.islower() else 2 if word.istitle() else 3
        return case_class, case_class << 8
    if digit_count == len(word):
        return 4, 4 << 8 | min(digit_count, 24)
    alnum_class = 5 + word.isupper()
    return alnum_class, alnum_class << 8 | min(len(word) // 8, 3)


def _hash_features(feature_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(feature_id + 1 << 48)
    for part in parts:
        hashes = (
            hashes ^ hashes >> np.uint64(31) ^ part.astype(np.uint64)
        ) * np.uint64(0x9E3779B97F4A7C15)
    return _NUM_LABELS + (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)
