"""Detect licence notices in documents using a positional index of each notice's rarest words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dialhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    offsets,
    offsets_to_parent_indices,
    slice_batches,
    sum_over_batches,
)
from dialhouse.llm.documents import doc_id, sanitized_text
from dialhouse.llm.license_notices import LICENSE_NOTICES, MARKER_PHRASES
from dialhouse.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

# Word positions are packed as (row index in the batch << _POSITION_BITS) + word offset in the document.
_POSITION_BITS = 32
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "word": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)

WordPositions = dict[bytes, np.ndarray]


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[bytes]
    key_phrases: list[range]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = MARKER_PHRASES + LICENSE_NOTICES,
    min_score: float = 0.8,
    max_drift: int = 4,
) -> DataFrame:
    """Scan `docs` for licence notices, returning `doc_id`, `n_words` and `matches` for each row.

    `notices` are (label, template text) pairs, each with at least one key phrase in braces. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lowercased. The first pass computes the
    corpus IDF of each template word. The second uses rare words to find candidate start positions,
    then looks up the remaining template words relative to each start, allowing up to `max_drift`
    inserted or missing words. A match must reach `min_score` of the template's total IDF weight and
    contain every key phrase verbatim. Only the word counts are shuffled.

    Each match has `template` (index into `notices`), `label`, `word` (0-based offset of its first key
    phrase) and `score` (fraction of the IDF weight matched). Matches are sorted by word, then by
    template. Null and empty texts have no words or matches, and long texts are not truncated. Duplicate
    rows and null ids each produce a row, empty input returns no rows, and extra columns are ignored.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    templates = [_parse_template(label, notice_text) for label, notice_text in notices]
    vocabulary = sorted({word for template in templates for word in template.words})
    texts = docs.select(doc_id(), sanitized_text())
    idf = _compute_idf(texts, vocabulary)
    index = _index_rare_words(templates, idf, min_score)

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], PUNCTUATION_SPLIT_TABLE)
            positions = _find_word_positions(words, vocabulary)
            batch_matches = sorted(
                (position, template_id, score)
                for template_id, starts in _find_candidate_starts(
                    index, positions
                ).items()
                for position, score in _verify_candidates(
                    templates[template_id], starts, positions, idf, min_score, max_drift
                )
            )
            matches: list[list[tuple]] = [[] for _ in range(len(batch))]
            for position, template_id, score in batch_matches:
                row_index, word_offset = divmod(position, 1 << _POSITION_BITS)
                matches[row_index].append(
                    (template_id, templates[template_id].label, word_offset, score)
                )
            yield {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "matches": matches,
            }

    return map_batches(texts, scan_partition, _SCAN_RESULT_SCHEMA)


def _parse_template(label: str, notice_text: str) -> _Template:
    parts = [
        part.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
        for part in re.split("[{}]", notice_text)
    ]
    bounds = offsets([len(part) for part in parts])
    key_phrases = [
        range(bounds[i], bounds[i + 1]) for i in range(1, len(parts), 2) if parts[i]
    ]
    if not key_phrases:
        raise ValueError(f"The notice for {label} marks no key phrase")
    return _Template(label, [word for part in parts for word in part], key_phrases)


def _compute_idf(texts: DataFrame, vocabulary: list[bytes]) -> dict[bytes, float]:
    def count_documents(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            positions = _find_word_positions(
                WordBatch(batch["text"], PUNCTUATION_SPLIT_TABLE), vocabulary
            )
            rows_per_word = (positions[word] >> _POSITION_BITS for word in vocabulary)
            yield np.array(
                [
                    len(batch),
                    *(
                        np.count_nonzero(np.diff(rows, prepend=-1))
                        for rows in rows_per_word
                    ),
                ]
            )

    doc_counts = sum_over_batches(
        texts.select("text"), count_documents, (len(vocabulary) + 1,)
    )
    return dict(zip(vocabulary, 1 + np.log((1 + doc_counts[0]) / (1 + doc_counts[1:]))))


def _index_rare_words(
    templates: list[_Template], idf: dict[bytes, float], min_score: float
) -> dict[bytes, list[tuple[int, int]]]:
    """Build (template id, offset) postings for enough of each template's rarest words that any match has one."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        weights = np.array([idf[word] for word in template.words])
        miss_budget = (1 - min_score) * weights.sum()
        for offset in np.argsort(-weights, kind="stable"):
            index[template.words[offset]].append((template_id, int(offset)))
            miss_budget -= weights[offset]
            if miss_budget < -1e-6:
                break
    return dict(index)


def _find_word_positions(words: WordBatch, vocabulary: list[bytes]) -> WordPositions:
    """Return the sorted, packed positions of each vocabulary word in a batch."""
    word_ids = (
        pc.index_in(words.values, pa.array(vocabulary, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(word_ids >= 0)
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    row_indices = offsets_to_parent_indices(words.bounds)[hits]
    positions = (row_indices << _POSITION_BITS) + hits - words.bounds[row_indices]
    return dict(
        zip(
            vocabulary,
            np.split(
                positions, np.searchsorted(word_ids[hits], range(1, len(vocabulary)))
            ),
        )
    )


def _find_candidate_starts(
    index: dict[bytes, list[tuple[int, int]]], positions: WordPositions
) -> dict[int, np.ndarray]:
    candidates = defaultdict(list)
    for word, postings in index.items():
        if len(positions[word]):
            for template_id, offset in postings:
                candidates[template_id].append(positions[word] - offset)
    return {
        template_id: np.unique(np.concatenate(starts))
        for template_id, starts in candidates.items()
    }


def _verify_candidates(
    template: _Template,
    starts: np.ndarray,
    positions: WordPositions,
    idf: dict[bytes, float],
    min_score: float,
    max_drift: int,
) -> Iterator[tuple[int, float]]:
    """Score the candidate starts and yield each match's first key phrase position and best score."""
    matched_weight = sum(
        idf[word]
        * (_find_nearest_positions(positions[word], starts + offset, max_drift) >= 0)
        for offset, word in enumerate(template.words)
    )
    scores = np.round(matched_weight / sum(idf[word] for word in template.words), 9)
    starts, scores = starts[scores >= min_score], scores[scores >= min_score]
    if not len(starts):
        return
    phrase_starts = []
    for phrase in template.key_phrases:
        shifted = (
            positions[template.words[offset]] - i for i, offset in enumerate(phrase)
        )
        phrase_starts.append(
            _find_nearest_positions(
                reduce(np.intersect1d, shifted), starts + phrase.start, max_drift
            )
        )
    has_all_phrases = np.min(phrase_starts, axis=0) >= 0
    yield from dict(
        sorted(
            zip(
                phrase_starts[0][has_all_phrases].tolist(),
                scores[has_all_phrases].tolist(),
            )
        )
    ).items()


def _find_nearest_positions(
    positions: np.ndarray, expected: np.ndarray, max_drift: int
) -> np.ndarray:
    """Return the nearest position to each expected position, or -1 if none is within `max_drift`."""
    if not len(positions):
        return np.full(len(expected), -1)
    insert_at = np.searchsorted(positions, expected)
    left = positions[np.maximum(insert_at - 1, 0)]
    right = positions[np.minimum(insert_at, len(positions) - 1)]
    nearest = np.where(np.abs(left - expected) <= np.abs(right - expected), left, right)
    return np.where(np.abs(nearest - expected) <= max_drift, nearest, -1)
