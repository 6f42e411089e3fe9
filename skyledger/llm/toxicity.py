"""Detect toxic passages as maximal scoring segments, trained on document-level labels.

A token's score is the log-odds of it occurring in a toxic rather than a clean document, under a
Dirichlet prior that assumes no difference (Monroe, Colaresi and Quinn, "Fightin' words", 2008).
Stems are also counted, so unseen inflections get a score. Tokens without evidence get a small
penalty, which gives scores a negative drift and keeps passages local. The ``segments`` module
finds every maximal segment, and an extreme value distribution fitted on clean documents gives each
segment's surprisal for a text of that length. A document's surprisals are summed and calibrated to
a probability.

Training reads a bounded sample. Scoring makes a single pass over the text with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    size,
    sqrt,
    when,
    zeroifnull,
)

from skyledger.llm import batches
from skyledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    lists,
    sizes_to_parent_indices,
)
from skyledger.llm.corpus import sample_by_hash, texts
from skyledger.llm.pretokenizer import LETTER, classify_code_points
from skyledger.llm.segments import ExtremeValueDistribution, find_maximal_segments
from skyledger.llm.tables import stored

MAX_EXAMPLES = 50_000
# Terms are hashed to this many bits, which bounds the lexicon size regardless of corpus size.
TERM_BITS = 24
STEM_LENGTHS = (4, 5, 6, 7)
# Pseudo-count of documents with and without each term, split in proportion to the class sizes.
PRIOR_DOCUMENTS = 1.0
# A term's score is its log odds ratio, minus one standard error, minus the log of this threshold.
MIN_ODDS_RATIO = 5
DRIFT = 0.02
SIGNIFICANCE_LEVEL = 0.05


class Lexicon(NamedTuple):
    """Hashed terms that indicate toxicity, and their scores."""

    terms: pd.Index
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. A document's log-odds of being toxic is ``intercept + slope * evidence``."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the documents of at most ``max_examples`` ids whose ``toxic`` label is 0 or 1.

    Other labels and null ids are ignored. Texts are deduplicated and treated as toxic if any of
    their labels is toxic. Unless both classes are present, the lexicon is empty and every score is
    the base rate.
    """
    valid_labels_df = labels_df.where(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    examples_df = texts(docs_df).join(
        broadcast(sample_by_hash(valid_labels_df, max_examples)), "doc_id"
    )
    examples_df = stored(examples_df.groupBy("text").agg(F.max("toxic").alias("toxic")))

    lexicon, leave_one_out_lexicons = _learn_lexicons(examples_df)
    broadcast_lexicons = docs_df.sparkSession.sparkContext.broadcast(
        leave_one_out_lexicons
    )

    def score_leave_one_out(batch: pa.RecordBatch) -> Columns:
        segments = _find_segments(
            batch["text"], broadcast_lexicons.value, batch["toxic"].to_numpy()
        )
        scores = lists(segments.scores, sizes_to_offsets(segments.counts))
        return {"toxic": batch["toxic"], "tokens": segments.tokens, "scores": scores}

    schema = "toxic int, tokens long, scores array<double>"
    scored_df = stored(
        batches.map_text_batches(examples_df, score_leave_one_out, schema)
    )
    null_distribution = _fit_null_distribution(scored_df.where("toxic = 0"))
    return ToxicityModel(
        lexicon, null_distribution, *_fit_calibration(scored_df, null_distribution)
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and significant ``passages``.

    A passage has ``start`` and ``end`` (exclusive) offsets in code points, and a ``p_value``: the
    probability of a score at least as high in a clean text of the same length. Scores depend only
    on the text, and each input row produces one output row regardless of its id. A null or empty
    text has no passages and gets the minimum score.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        segments = _find_segments(
            batch["text"], [model.lexicon], np.zeros(len(batch), int)
        )
        doc_idx = sizes_to_parent_indices(segments.counts)
        p_values = _compute_p_values(
            model.law, segments.scores, segments.tokens[doc_idx]
        )
        logits = model.intercept + model.slope * _compute_evidence(
            p_values, doc_idx, len(batch)
        )
        is_significant = p_values < SIGNIFICANCE_LEVEL
        passages = batches.to_struct_array(
            start=segments.starts, end=segments.ends, p_value=p_values
        )
        offsets = sizes_to_offsets(is_significant)[sizes_to_offsets(segments.counts)]
        return {
            "doc_id": batch["doc_id"],
            "score": _sigmoid(logits),
            "passages": lists(passages.filter(is_significant), offsets),
        }

    passage_type = "struct<start: long, end: long, p_value: double>"
    schema = f"doc_id long, score double, passages array<{passage_type}>"
    return batches.map_text_batches(texts(docs_df), score_batch, schema)


class _Tokens(NamedTuple):
    """The tokens (runs of letters) in a batch of texts."""

    bounds: (
        np.ndarray
    )  # offset of each text's first token, followed by the total token count
    starts: np.ndarray  # per token: start offset within its text, in code points
    ends: np.ndarray
    kinds: np.ndarray  # per token: row index into ``terms``
    terms: np.ndarray  # per distinct token: hashes of its lowercase form and its stems


def _tokenize(text: pa.Array) -> _Tokens:
    code_points = classify_code_points(text)
    is_letter = code_points.classes == LETTER
    is_boundary = np.diff(is_letter, prepend=False, append=False)
    is_boundary[code_points.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = is_letter[boundaries[:-1]]
    runs = batches.from_byte_buffer(code_points.data, code_points.offsets[boundaries])
    encoded_tokens = runs.filter(is_token).dictionary_encode()
    lowercased = pc.utf8_lower(encoded_tokens.dictionary.cast(pa.string()))
    hashes = [batches.xxh64(lowercased, seed=0)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, length).dictionary_encode()
        hashes.append(batches.xxh64(stems.dictionary, length)[stems.indices.to_numpy()])
        hashes[-1] = np.where(
            pc.utf8_length(lowercased).to_numpy() > length, hashes[-1], hashes[0]
        )

    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    token_offsets = np.searchsorted(starts, code_points.bounds)
    doc_starts = np.repeat(code_points.bounds[:-1], np.diff(token_offsets))
    terms = (np.stack(hashes, axis=1) >> 64 - TERM_BITS).astype(np.int64)
    return _Tokens(
        token_offsets,
        starts - doc_starts,
        ends - doc_starts,
        encoded_tokens.indices.to_numpy(),
        terms,
    )


class _Segments(NamedTuple):
    tokens: np.ndarray  # per text: token count
    counts: np.ndarray  # per text: segment count
    starts: np.ndarray  # per segment: start offset in code points
    ends: np.ndarray
    scores: np.ndarray


def _find_segments(
    text: pa.Array, lexicons: list[Lexicon], lexicon_idx: np.ndarray
) -> _Segments:
    """Find the maximal segments of each text, using the lexicon selected by ``lexicon_idx``."""
    tokens, scores_by_lexicon = _tokenize(text), []
    for terms, scores in lexicons:
        matches = np.append(scores, -DRIFT)[terms.get_indexer(tokens.terms.ravel())]
        scores_by_lexicon.append(matches.reshape(tokens.terms.shape).max(axis=1))
    doc_idx = sizes_to_parent_indices(np.diff(tokens.bounds))
    scores = np.stack(scores_by_lexicon)[lexicon_idx[doc_idx], tokens.kinds]
    # Consecutive repeats of a token add no evidence.
    scores[1:][(np.diff(tokens.kinds) == 0) & (np.diff(doc_idx) == 0)] = -DRIFT
    segments_by_doc = [
        find_maximal_segments(doc_scores)
        for doc_scores in np.split(scores, tokens.bounds[1:-1])
    ]
    counts = np.array([len(segments) for segments in segments_by_doc])
    matches = np.array(
        [segment for segments in segments_by_doc for segment in segments]
    ).reshape(-1, 3)
    start_idx, end_idx = matches[:, :2].astype(int).T + np.repeat(
        tokens.bounds[:-1], counts
    )
    spans = tokens.starts[start_idx], tokens.ends[end_idx - 1]
    return _Segments(np.diff(tokens.bounds), counts, *spans, matches[:, 2].copy())


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency in the batch, overall and in toxic documents."""
    tokens = _tokenize(batch["text"])
    doc_idx = sizes_to_parent_indices(np.diff(tokens.bounds))
    term_doc_pairs = np.sort(
        tokens.terms[tokens.kinds] << 32 | doc_idx[:, None], axis=None
    )
    term_doc_pairs = term_doc_pairs[np.diff(term_doc_pairs, prepend=-1) != 0]
    term_starts = np.flatnonzero(np.diff(term_doc_pairs >> 32, prepend=-1))
    labels = batch["toxic"].to_numpy()[term_doc_pairs.astype(np.uint32)]
    return {
        "term": term_doc_pairs[term_starts] >> 32,
        "anywhere": np.diff(term_starts, append=len(term_doc_pairs)),
        "toxic": np.add.reduceat(labels, term_starts, dtype=np.int64),
    }


def _learn_lexicons(examples_df: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full lexicon and its leave-one-out variants for clean and toxic examples."""
    n_docs, n_toxic = examples_df.agg(count("*"), count_if(col("toxic") == 1)).first()
    prior_toxic = PRIOR_DOCUMENTS * (n_toxic + 1) / (n_docs + 2)
    prior_clean = PRIOR_DOCUMENTS - prior_toxic
    counts_df = batches.map_text_batches(
        examples_df, _count_terms, "term int, anywhere int, toxic int"
    )
    counts_df = counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum(col("anywhere") - col("toxic")).alias("clean"),
    )

    def compute_term_score(toxic_count: Column, clean_count: Column) -> Column:
        odds_if_toxic = (toxic_count + prior_toxic) / (
            n_toxic - toxic_count + prior_toxic
        )
        odds_if_clean = (clean_count + prior_clean) / (
            n_docs - n_toxic - clean_count + prior_clean
        )
        std_error = sqrt(
            1 / (toxic_count + prior_toxic) + 1 / (clean_count + prior_clean)
        )
        score = log(odds_if_toxic / odds_if_clean / MIN_ODDS_RATIO) - std_error
        return (
            when((toxic_count > 0) & (score > 0), score).otherwise(-DRIFT).cast("float")
        )

    toxic_count = col("toxic")
    clean_count = col("clean")
    term_scores_df = counts_df.where((toxic_count > 0) & lit(n_toxic < n_docs)).select(
        "term",
        compute_term_score(toxic_count, clean_count).alias("score"),
        compute_term_score(toxic_count, greatest(clean_count - 1, lit(0))).alias(
            "for_clean"
        ),
        compute_term_score(toxic_count - 1, clean_count).alias("for_toxic"),
    )
    terms, *score_columns = term_scores_df.where("for_clean > 0").toArrow().columns
    term_index = pd.Index(terms.to_numpy(), dtype=np.int64)
    lexicon, *leave_one_out_lexicons = (
        Lexicon(term_index, column.to_numpy()) for column in score_columns
    )
    return lexicon, leave_one_out_lexicons


def _fit_null_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    total_score = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    totals = (
        zeroifnull(F.sum(column)) for column in ("tokens", size("scores"), total_score)
    )
    return ExtremeValueDistribution.fit(*clean_df.agg(*totals).first())


def _compute_p_values(
    null_distribution: ExtremeValueDistribution,
    scores: np.ndarray,
    token_counts: np.ndarray,
) -> np.ndarray:
    return -np.expm1(
        -np.exp(-null_distribution.surprise(scores, token_counts).clip(max=700))
    )


def _compute_evidence(
    p_values: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return ``log1p`` of the total surprisal of each document's significant segments.

    A document with no significant segments falls back to its highest-scoring segment.
    """
    surprisal = -np.log(p_values)
    max_surprisal = np.zeros(n_docs)
    np.maximum.at(max_surprisal, doc_idx, surprisal)
    total_surprisal = np.bincount(
        doc_idx, surprisal * (p_values < SIGNIFICANCE_LEVEL), n_docs
    )
    return np.log1p(np.maximum(max_surprisal, total_surprisal))


def _fit_calibration(
    scored_df: DataFrame, null_distribution: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram of the evidence (at most a few thousand bins)."""

    def bin_evidence(batch: pa.RecordBatch) -> Columns:
        doc_idx = pc.list_parent_indices(batch["scores"]).to_numpy()
        scores = batch["scores"].flatten().to_numpy()
        token_counts = batch["tokens"].to_numpy()
        evidence = _compute_evidence(
            _compute_p_values(null_distribution, scores, token_counts[doc_idx]),
            doc_idx,
            len(batch),
        )
        return {"evidence": evidence.round(2), "toxic": batch["toxic"]}

    evidence_df = batches.map_row_batches(
        scored_df, bin_evidence, "evidence double, toxic int"
    )
    histogram = sorted(evidence_df.groupBy("evidence", "toxic").count().collect())
    # One clean pseudo-observation with zero evidence and a weak L2 penalty keep the fit finite.
    evidence, labels, counts = np.array([(0, 0, 1), *histogram], float).T
    features = np.stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(100):
        probs = _sigmoid(weights @ features)
        gradient = features @ (counts * (probs - labels)) + l2_penalty * weights
        hessian = features * (
            counts * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
