"""Toxic passage detection using maximal scoring segments over per-word scores.

Each word is scored by its log-odds of appearing in a toxic versus a clean document, with Dirichlet priors. A single
pass finds all maximal scoring segments, so a few toxic lines are detected even in a long document. Extreme-value
statistics give a length-adjusted surprise score, which is calibrated to a probability using labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import broadcast_if_small, skew_join
from showbill.llm.blocks import run_starts, slice_batches
from showbill.llm.corpus import select_texts, without
from showbill.llm.segments import joint_surprise, maximal_segments, surprise
from showbill.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.5
# A passage is significant if its p-value is below this level.
SIGNIFICANCE = 0.05
# Longer words are also counted by their prefix of this length, so rare forms of a toxic word still match.
STEM_LETTERS = 5
# Dirichlet prior pseudo-count added to every term, split between the classes in proportion to their size.
PRIOR_DOCUMENTS = 1.0
# Prior log-odds that a term is toxic, and the minimum posterior log-odds for inclusion in the lexicon.
PRIOR_LOG_ODDS, LEAST_LOG_ODDS = -8.0, -5.0
# A toxic term must be at least this many times more likely in toxic text than in clean text.
MIN_ODDS_RATIO = 5.0

_WORD_SEPARATOR = r"[^\pL\pM\pN_]+"
_SLICE_BYTES = 2**21
_SHINGLE_WORDS = 5
_MINHASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` of terms with positive log-odds; out-of-vocabulary words score `-drift`.

    Surprise scores are mapped to probabilities by a logistic curve centred on `midpoint` with lower bound `floor`.
    """

    lexicon: pa.Table
    drift: float
    midpoint: float = -math.log(SIGNIFICANCE)
    spread: float = 1.0
    floor: float = 0.0


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, least_share: float = 1e-6
) -> ToxicityModel:
    """Fit a model on documents labelled 0 or 1 in `labels(doc_id, toxic)`, using each document's maximum label.

    A term's relative frequency in toxic text must reach `least_share`, capping the lexicon at 1 / `least_share` terms.
    A cluster of exact or near duplicates counts as one document. If a class is missing, nothing is predicted toxic.
    """
    examples = _build_training_examples(docs, labels)
    batch_counts = examples.mapInArrow(
        _term_counts, "term string, toxic double, clean double"
    )
    counts = materialize(
        batch_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    model = _fit_term_weights(counts, least_share)

    # Use leave-one-out scores, since in-sample scores would make the calibration overconfident.
    def score_leave_one_out(label: int, weight_col: str) -> DataFrame:
        lexicon = pa.table(
            {"term": model.lexicon["term"], "log_odds": model.lexicon[weight_col]}
        )
        return _detect_toxic_passages(
            examples.where(F.col("toxic") == label), replace(model, lexicon=lexicon)
        )

    surprise_bin = F.round(F.least(F.col("surprise"), F.lit(60.0)), 1).alias("surprise")
    scored = score_leave_one_out(1, "without_a_toxic").unionByName(
        score_leave_one_out(0, "without_a_clean")
    )
    histogram = (
        scored.groupBy(surprise_bin, "toxic")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    return replace(
        model,
        lexicon=model.lexicon.select(["term", "log_odds"]),
        **_fit_calibration_curve(histogram, model),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (toxicity probability), predicted, surprise and passages for each document.

    `passages` lists significant passages with their character offsets. Scoring uses only the text; null or empty
    text gets no passages and a low score. See `corpus` for how missing and duplicate ids are handled.
    """
    sigmoid = 1 / (1 + F.exp((model.midpoint - F.col("surprise")) / model.spread))
    scored = _detect_toxic_passages(select_texts(docs), model).withColumn(
        "score", model.floor + (1 - model.floor) * sigmoid
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "surprise", "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    return without(docs, score_toxicity(docs, model).where(F.col("predicted") == 1))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled (text, toxic, weight) rows, weighted by the inverse size of their largest MinHash bucket."""
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = materialize(
        select_texts(docs).join(broadcast_if_small(doc_labels), "doc_id")
    )
    minhashes = materialize(
        labelled.mapInArrow(_minhash_batches, "doc_id long, family long")
    )
    bucket_sizes = skew_join(minhashes, minhashes.groupBy("family").count(), "family")
    weights = materialize(
        bucket_sizes.groupBy("doc_id").agg((1 / F.max("count")).alias("weight"))
    )
    return labelled.join(broadcast_if_small(weights), "doc_id").select(
        "text", "toxic", "weight"
    )


def _fit_term_weights(counts: DataFrame, least_share: float) -> ToxicityModel:
    total_toxic, total_clean = (
        1 + (total or 0) for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")

    def posterior(toxic: Column, clean: Column) -> Column:
        """Return the posterior probability that a term is toxic, based on the likelihood ratio of its counts."""
        classes = [(toxic, toxic_share), (clean, 1 - toxic_share)]
        evidence = sum(
            F.when(n > 0, n * F.log(n / (toxic + clean) / prior)).otherwise(0)
            for n, prior in classes
        )
        log_odds = evidence + PRIOR_LOG_ODDS
        meets_thresholds = (log_odds > LEAST_LOG_ODDS) & (
            odds_ratio(toxic, clean) > MIN_ODDS_RATIO
        )
        return F.when(meets_thresholds, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)

    def odds_ratio(toxic: Column, clean: Column) -> Column:
        return (toxic / toxic_share + PRIOR_DOCUMENTS) / (
            clean / (1 - toxic_share) + PRIOR_DOCUMENTS
        )

    def log_odds(toxic: Column, clean: Column) -> Column:
        return F.log1p(posterior(toxic, clean) * (odds_ratio(toxic, clean) - 1))

    term_weights = counts.where(toxic >= least_share * total_toxic).select(
        "term",
        log_odds(toxic, clean).alias("log_odds"),
        log_odds(F.greatest(toxic - 1, F.lit(0.0)), clean).alias("without_a_toxic"),
        log_odds(toxic, F.greatest(clean - 1, F.lit(0.0))).alias("without_a_clean"),
        (posterior(toxic, clean) * (toxic / total_toxic - clean / total_clean)).alias(
            "excess"
        ),
    )
    lexicon = term_weights.where(F.col("without_a_clean") > 0).toArrow()
    # In toxic text, the excess probability mass on lexicon terms is offset by a deficit on all other words.
    return ToxicityModel(
        lexicon, drift=-math.log1p(-max(pc.sum(lexicon["excess"]).as_py() or 0.0, 1e-3))
    )


def _fit_calibration_curve(
    histogram: pa.Table, prior: ToxicityModel
) -> dict[str, float]:
    """Grid-search the maximum-likelihood calibration curve, weakly regularised towards the prior's midpoint."""
    surprises, toxic, weights = (
        histogram[name].to_numpy() for name in ("surprise", "toxic", "weight")
    )

    def penalized_log_likelihood(params: tuple[float, float, float]) -> float:
        midpoint, spread, floor = params
        # Keep probabilities away from 0 and 1 to limit the influence of a mislabelled example.
        probs = floor + (0.999 - floor) / (1 + np.exp((midpoint - surprises) / spread))
        return (
            weights @ np.log(np.where(toxic, probs, 1 - probs))
            - abs(midpoint - prior.midpoint) / 10
        )

    grid = product(
        np.arange(1, 40, 0.25).tolist(),
        (0.5, 1.0, 2.0, 4.0),
        (1e-4, 1e-3, 0.003, 0.01, 0.03, 0.1, 0.2),
    )
    # Require midpoint >= spread so text with no evidence stays below the threshold, even if most labels are toxic.
    candidates = (params for params in grid if params[0] >= params[1])
    return dict(
        zip(
            ("midpoint", "spread", "floor"),
            max(candidates, key=penalized_log_likelihood),
        )
    )


def _detect_toxic_passages(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with its significant `passages` and their joint `surprise`."""
    lexicon = df.sparkSession.sparkContext.broadcast(
        model.lexicon.filter(pc.field("log_odds") > 0)
    )
    drift = model.drift

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = lexicon.value["term"].combine_chunks()
        log_odds = lexicon.value["log_odds"]
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens = _TokenizedTexts(batch["text"])
            term_scores = (
                log_odds.take(pc.index_in(tokens.terms, vocabulary))
                .fill_null(-drift)
                .to_numpy()
            )
            scores = np.maximum(term_scores[tokens.word], term_scores[tokens.stem])
            text_spans = zip(
                batch["text"], starmap(slice, pairwise(tokens.bounds.tolist()))
            )
            surprises, passages = zip(
                *(
                    _score_text(text, tokens.written[span], scores[span], drift)
                    for text, span in text_spans
                )
            )
            scored = batch.drop_columns("text").append_column(
                "surprise", pa.array(surprises)
            )
            yield scored.append_column(
                "passages", pa.array(passages, pa.list_(_PASSAGE_TYPE))
            )

    result_ddl = "surprise double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
    return df.mapInArrow(
        score_batches, f"{df.drop('text').schema.toDDL()}, {result_ddl}"
    )


def _score_text(
    text: pa.Scalar, words: pa.Array, scores: np.ndarray, drift: float
) -> tuple[float, list[tuple]]:
    segments = {
        segment: surprise(segment.score, len(scores), drift)
        for segment in maximal_segments(scores)
    }
    significant = {
        segment: value
        for segment, value in segments.items()
        if value > -math.log(SIGNIFICANCE)
    }
    if not significant:
        return max(segments.values(), default=surprise(0.0, len(scores), drift)), []

    raw_text, offset, word_spans = text.as_py(), 0, []
    for word in words.dictionary_decode().to_numpy(zero_copy_only=False):
        offset = raw_text.index(word, offset) + len(word)
        word_spans.append((offset - len(word), offset))
    passages = [
        (
            word_spans[start][0],
            word_spans[end - 1][1],
            score,
            -math.expm1(-math.exp(-value)),
        )
        for (start, end, score), value in significant.items()
    ]
    return joint_surprise(list(significant.values())), passages


class _TokenizedTexts:
    """Flattened tokens for a batch of texts. `word` and `stem` hold each token's indices into the distinct `terms`."""

    def __init__(self, texts: pa.Array):
        # Dictionary-encode the whitespace-delimited chunks so the regex runs once per distinct chunk.
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(chunks.dictionary, _WORD_SEPARATOR)
        non_empty = np.flatnonzero(pc.binary_length(parts.values)).astype(np.int32)
        token_ids = pa.ListArray.from_arrays(
            np.searchsorted(non_empty, parts.offsets), non_empty
        ).take(chunks.indices)
        self.bounds = token_ids.offsets.take(split.offsets).to_numpy()
        self.written = pa.DictionaryArray.from_arrays(token_ids.values, parts.values)

        words = pc.utf8_lower(parts.values)
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "-", ""
        )
        stems = pc.if_else(
            pc.greater(pc.utf8_length(words), STEM_LETTERS), prefixes, words
        )
        encoded = pa.concat_arrays([words, stems]).dictionary_encode()
        self.terms = encoded.dictionary
        self.word, self.stem = encoded.indices.to_numpy().reshape(2, -1)[
            :, token_ids.values.to_numpy()
        ]


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted document frequency in the toxic and clean classes, per batch."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        tokens = _TokenizedTexts(batch["text"])
        doc_idx = np.repeat(np.arange(len(batch)) << 32, np.diff(tokens.bounds))
        doc_term_keys = np.sort(
            np.concatenate([doc_idx + tokens.word, doc_idx + tokens.stem])
        )
        doc_idx, term_idx = np.divmod(doc_term_keys[run_starts(doc_term_keys)], 2**32)
        weight = batch["weight"].to_numpy()
        toxic = batch["toxic"].to_numpy()
        by_class = weight * toxic, weight * (1 - toxic)
        sums = [
            np.bincount(term_idx, weights[doc_idx], len(tokens.terms)).astype(float)
            for weights in by_class
        ]
        yield pa.record_batch([tokens.terms, *sums], names=["term", "toxic", "clean"])


def _minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield MinHash values of each text's shingles. Near duplicates share at least one with high probability."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        signatures = []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, text.lower().split() or [b""]), np.uint64
            )
            shingles = np.convolve(
                hashes,
                _MINHASH_MULTIPLIERS[0] ** np.arange(_SHINGLE_WORDS, dtype=np.uint64),
                "valid",
            )
            signatures.append(
                np.multiply.outer(_MINHASH_MULTIPLIERS, shingles).min(axis=1)
            )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), len(_MINHASH_MULTIPLIERS))
        yield pa.record_batch(
            {"doc_id": doc_ids, "family": np.concatenate(signatures).view(np.int64)}
        )
