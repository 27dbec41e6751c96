"""Toxicity scoring with multiple-instance learning: sentence scores are learnt from document-level labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, log, when, xxhash64

from dialhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    offsets_to_parent_indices,
    slice_batches,
    build_struct_list_array,
)
from dialhouse.llm.documents import (
    aggregate_binary_labels,
    doc_id,
    join_on_unique_key,
    sanitized_text,
)
from dialhouse.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from dialhouse.sources.scratch import materialize, scratch_scope

_STEM_LENGTH = 4
# Fixed intercept of the sentence-level logistic model.
_BIAS = -6.0
# Critical value of the likelihood-ratio test at p = 0.01.
_MIN_EVIDENCE = 6.63
# In large samples even common words are significant, so a term's odds ratio must also exceed this.
_MIN_LIFT = 3
# A term with this test statistic is regularised by one clean pseudo-document; stronger terms by far less.
_DOUBTED_EVIDENCE = 35.0
_MIN_BACKGROUND_HAZARD = 1e-4
_TRAINING_STEPS = 400
_TERM_COUNT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "toxic": pa.float64(),
        "docs": pa.int64(),
        "occurrences": pa.int64(),
    }
)
_HIT_TYPE = pa.struct({"sentence": pa.int32(), "term": pa.int32()})
_BAG_SCHEMA = pa.schema({"label": pa.float64(), "hits": pa.list_(_HIT_TYPE)})
_PREDICTION_DDL = (
    "score double, offending array<struct<start bigint, length bigint, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for words and stems (ending in `*`), plus a background hazard for toxicity no term explains.

    Each word maps to the first term it matches. A sentence's score is a logistic function of the weights
    of its distinct terms, rescaled to exactly 0 when there are none, so length alone never makes a
    document toxic. A document's score is the noisy-OR of its sentences and the background, i.e. the
    probability that at least one of them is toxic.
    """

    terms: list[str]
    weights: np.ndarray
    background: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 5_000,
    max_occurrences: int = 1_000_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model to `labels.toxic`, a document-level label that is 1 if any sentence is toxic.

    Up to `max_examples` labelled documents are sampled by id hash, then deduplicated by text. Spark
    selects the `max_terms` terms most associated with toxic documents and extracts their occurrences from
    each example, downsampling further if needed to keep about `max_occurrences`. Only those occurrences
    are collected for the optimiser, which maximises the noisy-OR likelihood. The `penalty` on each term's
    squared hazard spreads weight across co-occurring terms, so each is still detected on its own.

    Null ids and labels other than 0 or 1 are ignored, and multiple labels for the same id or text are
    averaged. Unless there are both toxic and clean examples, the model has no terms and predicts only
    the background score.
    """
    with scratch_scope():
        doc_labels = aggregate_binary_labels(labels, "toxic").join(
            docs.select(doc_id()), "doc_id", "left_semi"
        )
        sample = materialize(
            doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples),
            "sample",
        )
        texts = join_on_unique_key(
            docs.select(doc_id(), "text"), sample, "doc_id"
        ).select(sanitized_text(), "label")
        examples = materialize(
            texts.groupBy("text").agg(expr("avg(label) AS label")), "toxicity-examples"
        )
        term_stats = _select_terms(examples, max_terms)
        terms = [row.term for row in term_stats]
        if (
            occurrences := sum(row.occurrences for row in term_stats)
        ) > max_occurrences:
            examples = examples.filter(
                f"pmod(xxhash64(text), {occurrences}) < {max_occurrences}"
            )
        bags = _extract_term_hits(examples, terms).toArrow()
    pseudo_counts = np.square([_DOUBTED_EVIDENCE / row.evidence for row in term_stats])
    return ToxicityModel(terms, *_maximise_likelihood(bags, pseudo_counts, penalty))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Return `doc_id`, `score` and the `offending` sentences for each row, without a shuffle.

    Sentences end at line breaks and at `.`, `!` or `?` followed by whitespace. Those scoring at least
    `min_sentence_score` are listed in order with their start (0-based character offset), length and score.
    Null and empty texts get the background score, and long texts are not truncated. Duplicate rows and
    null ids each produce a row, empty input produces no rows, and other columns are ignored.
    """
    prediction = _predict_toxicity(model, min_sentence_score).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose toxicity score is below the threshold, preserving all columns."""
    return docs.filter(
        _predict_toxicity(model, min_sentence_score=np.inf)["score"] < threshold
    )


class _BatchTerms:
    """Dictionary-encoded terms of a batch. `numbers` indexes `distinct`: row 0 for words, row 1 for stems."""

    def __init__(self, words: WordBatch):
        encoded_words = words.values.dictionary_encode()
        lowercased = pc.utf8_lower(encoded_words.dictionary.cast(pa.string()))
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH), "*", ""
        )
        stems = pc.if_else(
            pc.less(pc.utf8_length(lowercased), _STEM_LENGTH), lowercased, stems
        )
        terms = pa.concat_arrays([lowercased, stems]).dictionary_encode()
        self.distinct = terms.dictionary
        self.numbers = terms.indices.to_numpy().reshape(2, -1)[
            :, encoded_words.indices.to_numpy()
        ]


class _BatchSentences:
    """A batch's sentences: their byte offsets (`bounds`), row indices (`rows`) and distinct matched terms."""

    def __init__(self, texts: pa.Array, lexicon: list[str]):
        self.words = WordBatch(texts, PUNCTUATION_SPLIT_TABLE)
        data = np.frombuffer(self.words.data, np.uint8)
        is_sentence_end = data == ord("\n")
        is_sentence_end[1:] |= (data[1:] <= ord(" ")) & np.isin(
            data[:-1], list(b".!?"), kind="sort"
        )
        self.bounds = np.append(0, np.flatnonzero(is_sentence_end) + 1)
        self.rows = (
            np.searchsorted(self.words.text_bounds, self.bounds[:-1], "right") - 1
        )
        terms = _BatchTerms(self.words)
        lexicon_indices = pc.index_in(
            terms.distinct, pa.array(lexicon, pa.string())
        ).fill_null(len(lexicon))
        term_indices = lexicon_indices.to_numpy()[terms.numbers].min(axis=0)
        hit_positions = np.flatnonzero(term_indices < len(lexicon))
        sentence_indices = (
            np.searchsorted(self.bounds, self.words.starts[hit_positions], "right") - 1
        )
        self.hit_sentences, self.hit_terms = _distinct_pairs(
            sentence_indices, term_indices[hit_positions]
        )

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start offset within its text and its length, both in characters."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) >> 6 == 0b10
        )
        text_start = self.words.text_bounds[self.rows[sentence_indices]]
        byte_offsets = np.array(
            [
                text_start,
                self.bounds[sentence_indices],
                self.bounds[sentence_indices + 1] - 1,
            ]
        )
        return tuple(
            np.diff(
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets),
                axis=0,
            )
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((first.astype(np.int64) << 32 | second).ravel())
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _compute_hazards(logits: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is non-toxic, which is additive under noisy-OR."""
    return np.logaddexp(0, logits) - np.logaddexp(0, _BIAS)


def _select_terms(examples: DataFrame, max_terms: int) -> list[Row]:
    """Select terms over-represented in toxic examples, using a likelihood-ratio test on document counts."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = WordBatch(batch["text"], PUNCTUATION_SPLIT_TABLE)
            terms = _BatchTerms(words)
            row_indices, term_indices = _distinct_pairs(
                offsets_to_parent_indices(words.bounds), terms.numbers
            )
            yield {
                "term": terms.distinct,
                "toxic": np.bincount(
                    term_indices, batch["label"].to_numpy()[row_indices]
                ),
                "docs": np.bincount(term_indices),
                "occurrences": np.bincount(terms.numbers.ravel()),
            }

    def log_likelihood(toxic: Column, docs: Column) -> Column:
        class_counts = (toxic, docs - toxic)
        return sum(
            when(count > 1e-9, count * log(count / docs)).otherwise(0)
            for count in class_counts
        )

    total_toxic, total_docs = map(
        lit, examples.selectExpr("coalesce(sum(label), 0)", "count(*)").first()
    )
    toxic, docs = col("toxic"), col("docs")
    split_log_likelihood = log_likelihood(toxic, docs) + log_likelihood(
        total_toxic - toxic, total_docs - docs
    )
    ranked_terms = (
        map_batches(examples, count_terms, _TERM_COUNT_SCHEMA)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COUNT_SCHEMA.names[1:]))
        .filter(
            (toxic > 1)
            & (
                toxic * (total_docs - total_toxic)
                > _MIN_LIFT * total_toxic * (docs - toxic)
            )
        )
        .withColumn(
            "evidence",
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_docs)),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
    )
    return ranked_terms.limit(max_terms).collect()


def _extract_term_hits(examples: DataFrame, terms: list[str]) -> DataFrame:
    def extract_hits(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sentences = _BatchSentences(batch["text"], terms)
            row_indices = sentences.rows[sentences.hit_sentences]
            hits = build_struct_list_array(
                row_indices,
                len(batch),
                sentence=sentences.hit_sentences,
                term=sentences.hit_terms,
            )
            yield {"label": batch["label"], "hits": hits}

    return map_batches(examples, extract_hits, _BAG_SCHEMA)


def _maximise_likelihood(
    bags: pa.Table, doubts: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and the background hazard by projected gradient ascent with Adam.

    `doubts` holds each term's prior, as a pseudo-count of clean documents containing it.
    """
    term_count = len(doubts)
    if not bags.num_rows:
        return np.zeros(term_count), _MIN_BACKGROUND_HAZARD
    labels = bags["label"].to_numpy()
    hits = bags["hits"].combine_chunks()
    hit_docs = pc.list_parent_indices(hits).to_numpy()
    hit_sentences, hit_terms = (field.to_numpy() for field in hits.flatten().flatten())
    sentence_keys, hit_sentences = np.unique(
        hit_docs << 32 | hit_sentences, return_inverse=True
    )
    sentence_docs = sentence_keys >> 32

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        background = np.exp(parameters[-1])
        logits = _BIAS + np.bincount(hit_sentences, parameters[hit_terms])
        hazards = background + np.bincount(
            sentence_docs, _compute_hazards(logits), len(labels)
        )
        hazard_grad = labels / -np.expm1(-hazards) - 1
        logit_grad = hazard_grad[sentence_docs] / (1 + np.exp(-logits))
        term_logits = _BIAS + parameters[:-1]
        penalty_grad = (doubts + 2 * penalty * _compute_hazards(term_logits)) / (
            1 + np.exp(-term_logits)
        )
        weight_grad = (
            np.bincount(hit_terms, logit_grad[hit_sentences], term_count) - penalty_grad
        )
        return np.append(weight_grad, background * hazard_grad.sum())

    # Initialise every term at even odds; clean documents and the prior then shrink the uninformative weights.
    parameters = np.append(np.full(term_count, -_BIAS), np.log(0.01))
    lower_bounds = np.append(np.zeros(term_count), np.log(_MIN_BACKGROUND_HAZARD))
    first_moment = np.zeros(term_count + 1)
    second_moment = np.zeros(term_count + 1)
    for learning_rate in np.linspace(0.2, 0.01, _TRAINING_STEPS):
        grad = compute_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        parameters = np.maximum(
            parameters + learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return parameters[:-1], float(np.exp(parameters[-1]))


def _predict_toxicity(model: ToxicityModel, min_sentence_score: float) -> Column:
    def predict_slice(texts: pa.Array) -> pa.Array:
        sentences = _BatchSentences(texts, model.terms)
        sentence_indices, hit_sentences = np.unique(
            sentences.hit_sentences, return_inverse=True
        )
        hazards = _compute_hazards(
            _BIAS + np.bincount(hit_sentences, model.weights[sentences.hit_terms])
        )
        doc_hazards = model.background + np.bincount(
            sentences.rows[sentence_indices], hazards, len(texts)
        )
        scores = -np.expm1(-hazards)
        sentence_indices = sentence_indices[scores >= min_sentence_score]
        scores = scores[scores >= min_sentence_score]
        start, length = sentences.spans(sentence_indices)
        offending = build_struct_list_array(
            sentences.rows[sentence_indices],
            len(texts),
            start=start,
            length=length,
            score=scores,
        )
        return pa.StructArray.from_arrays(
            [-np.expm1(-doc_hazards), offending], ["score", "offending"]
        )

    def predict(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([predict_slice(batch["text"]) for batch in slices])

    return arrow_udf(predict, _PREDICTION_DDL)(sanitized_text())
