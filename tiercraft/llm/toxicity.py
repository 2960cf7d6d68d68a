"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon used for the density features is learned from the labels, so it adapts to the corpus's languages. It is
cross-fitted: each training text is featurised with the lexicon of the other folds, so it is treated like unseen text,
and calibration uses out-of-fold margins.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.arrays import HashTable, slice_by_bytes, split_batches
from tiercraft.llm.boosted_trees import BoostedTrees, IsotonicCurve
from tiercraft.llm.frames import bounded_sample, prepare_corpus, text_or_empty
from tiercraft.llm.toxicity_features import FEATURES, Reading, extract_text_features
from tiercraft.operators.partials import from_matrix
from tiercraft.storage import Scratch

log = logging.getLogger(__name__)

THRESHOLD = 0.7
_N_FOLDS = 5
# Minimum strength per grade: the lower confidence bound of a term's toxic rate, rescaled from [prior, 1] to [0, 1].
_GRADE_THRESHOLDS = (0.2, 0.45, 0.75)
_TERM_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_N_FOLDS)
]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and a calibration curve, all bounded in size by the training sample."""

    lexicon: HashTable
    trees: BoostedTrees
    curve: IsotonicCurve

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 40_000,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Fit on a seeded sample of at most ``sample_rows`` distinct texts whose ``toxic`` label is 0 or 1.

        Other labels are ignored, texts are deduplicated, and a text with conflicting labels counts as toxic. The
        lexicon keeps every predictive term in the sample. If there are no toxic examples, every text scores 0.
        """
        with Scratch() as scratch:
            sample = scratch.store(
                _sample_training_data(
                    prepare_corpus(docs), labels, sample_rows, seed, scratch
                )
            )
            *fold_lexicons, lexicon = _learn_lexicons(sample)
            x, y, folds = _cross_fitted_features(sample, fold_lexicons)
        if not y.any():
            log.warning("No text is labelled toxic, so every text will score 0")
        oof_margins = np.zeros(len(y))
        for held_out in (folds == fold for fold in range(_N_FOLDS)):
            oof_margins[held_out] = BoostedTrees.fit(
                x[~held_out], y[~held_out]
            ).margins(x[held_out])
        return cls(lexicon, BoostedTrees.fit(x, y), IsotonicCurve.fit(oof_margins, y))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is toxic, for every row.

        Null and empty texts score the same as a text with no words, and identical texts get identical scores. A long
        text is scored by its most toxic passage, so scattered weak terms do not accumulate and clean text does not
        dilute a toxic passage.
        """
        return docs.select("doc_id", self._probability(text_or_empty()).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that score below the threshold, leaving the schema unchanged."""
        return docs.where(self._probability(text_or_empty()) < threshold)

    def _probability(self, text: Column) -> Column:
        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            x = np.concatenate(
                [
                    extract_text_features(texts[chunk], self.lexicon)
                    for chunk in slice_by_bytes(texts)
                ]
            )
            return pa.array(self.curve(self.trees.margins(x)))

        return score_toxicity(text)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, size: int, seed: int, scratch: Scratch
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    labelled = texts.select("doc_id", F.xxhash64("text").alias("content")).join(
        valid_labels, "doc_id"
    )
    deduplicated = labelled.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sampled = bounded_sample(scratch.store(deduplicated), size, "content", seed)
    return texts.join(F.broadcast(sampled), "doc_id").withColumn(
        "fold", F.pmod("content", F.lit(_N_FOLDS))
    )


def _learn_lexicons(sample: DataFrame) -> list[HashTable]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds."""
    prior = sample.agg(
        (F.count_if(F.col("toxic") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]

    def compute_strength(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_N_FOLDS) if fold != held_out_fold]
        clean, toxic = (
            sum(F.col(f"{label}_{fold}") for fold in folds)
            for label in ("clean", "toxic")
        )
        # Lower bound of the Wilson score interval with z = 2.
        n = clean + toxic
        lower_bound = (
            toxic + 2 - 2 * F.sqrt(toxic * clean / F.greatest(n, F.lit(1)) + 1)
        ) / (n + 4)
        return (lower_bound - prior) / (1 - prior)

    counts = sample.mapInArrow(
        _count_term_evidence,
        ", ".join(["term long", *(f"{name} int" for name in _TERM_COUNT_COLUMNS)]),
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS)
    )
    scored = totals.select(
        "term", F.array(*map(compute_strength, range(_N_FOLDS + 1))).alias("strengths")
    )
    selected = scored.where(F.array_max("strengths") >= _GRADE_THRESHOLDS[0]).toArrow()
    terms = selected["term"].to_numpy().view(np.uint64)
    grades = (
        np.searchsorted(
            _GRADE_THRESHOLDS, _to_matrix(selected["strengths"], _N_FOLDS + 1), "right"
        )
        - 1
    )
    return [
        HashTable.of(terms[column >= 0], column[column >= 0]) for column in grades.T
    ]


def _count_term_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield log-scaled term counts by label and fold. A text with ``n`` occurrences adds ``1 + floor(log2(n))``."""
    for batch in split_batches(batches, 4 << 20):
        parsed = Reading.of(batch["text"])
        column_ids = batch["toxic"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy()
        for hashes in parsed.terms():
            terms, term_ids = np.unique(hashes, return_inverse=True)
            pairs, term_freqs = np.unique(
                term_ids * len(batch) + parsed.words.owners, return_counts=True
            )
            (term_ids, text_ids), weights = (
                np.divmod(pairs, len(batch)),
                np.frexp(term_freqs)[1],
            )
            counts = np.bincount(
                column_ids[text_ids] * len(terms) + term_ids,
                weights,
                len(_TERM_COUNT_COLUMNS) * len(terms),
            )
            columns = counts.astype(np.int32).reshape(
                len(_TERM_COUNT_COLUMNS), len(terms)
            )
            yield pa.record_batch(
                [terms.view(np.int64), *columns], ["term", *_TERM_COUNT_COLUMNS]
            )


def _cross_fitted_features(
    sample: DataFrame, lexicons: list[HashTable]
) -> tuple[np.ndarray, ...]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            for fold, lexicon in enumerate(lexicons):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                if len(rows):
                    features = from_matrix(extract_text_features(rows["text"], lexicon))
                    yield rows.select(["content", "toxic", "fold"]).append_column(
                        "x", features
                    )

    table = sample.mapInArrow(
        extract_features, "content long, toxic int, fold long, x array<double>"
    ).toArrow()
    table = table.sort_by("content")
    return (
        _to_matrix(table["x"], len(FEATURES)),
        table["toxic"].to_numpy(),
        table["fold"].to_numpy(),
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)
