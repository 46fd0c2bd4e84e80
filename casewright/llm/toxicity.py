"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes ratios.

Each feature is an n-gram's sublinear term frequency times its log-count ratio, the log of how much
more often it occurs in toxic texts than in clean ones. Logistic regression is fitted on these
features, so the model relies on the ratios where data is sparse and corrects them where it is
plentiful. Character n-grams, unlike words, generalize to unseen inflections and compounds.

Counting and fitting are distributed over all labelled rows. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewright.llm.arrays import bounds_to_row_indices, iter_text_chunks
from casewright.llm.frames import IntermediateTables, saved, sanitize_text
from casewright.llm.ngrams import NgramExtractor, NgramConfig, count_by_class
from casewright.primitives.skew import broadcast_if_small

NGRAMS = NgramConfig(shortest=4, longest=8, bits=21, categories="LMNS")

# Per-text cap on an n-gram's count: repetition is informative, but spam must not skew the ratio.
_MAX_COUNT_PER_TEXT = 3

# G-test critical value at p = 0.001, and the number of n-grams kept regardless of significance.
_G_TEST_CRITICAL_VALUE = 10.83
_MIN_FEATURES = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: log odds = ``intercept`` + dot(frequencies of ``buckets``, ``weights``)."""

    ngrams: NgramConfig
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0


class _FeatureExtractor:
    def __init__(self, model: ToxicityModel):
        self._reader = NgramExtractor(model.ngrams)
        self._model = model
        self._wanted = np.zeros(model.ngrams.buckets, bool)
        self._wanted[model.buckets] = True

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return feature indices, weighted frequencies and per-text bounds (CSR layout).

        Frequencies are normalized by length because longer texts match more n-grams by chance.
        Only the cube root is applied, so a toxic passage is still detectable in a very long text.
        """
        buckets, bounds, counts = self._reader.tally(texts, self._wanted)
        indices = np.searchsorted(self._model.buckets, buckets)
        length_factors = np.cbrt(1500 / (pc.utf8_length(texts).to_numpy() + 500))
        frequencies = np.log2(1 + counts) * np.repeat(length_factors, np.diff(bounds))
        return indices, frequencies * self._model.weights[indices], bounds


def _g_statistic(counts: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's G statistic for a test of independence from the label."""
    statistic = np.zeros(counts.shape[1])
    for observed in (counts, max_counts - counts):
        expected = max_counts / max_counts.sum() * observed.sum(axis=0)
        ratio = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        statistic += 2 * (observed * np.log(ratio)).sum(axis=0)
    return statistic


def _fit_naive_bayes(
    labelled_df: DataFrame,
    class_sizes: np.ndarray,
    ngrams: NgramConfig,
    max_features: int,
) -> ToxicityModel:
    """Select the most discriminative n-grams and weight them by their log-count ratios."""
    counts = count_by_class(labelled_df, ngrams, 2, _MAX_COUNT_PER_TEXT)
    max_counts = class_sizes * _MAX_COUNT_PER_TEXT
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    chunks = np.array_split(nonzero_buckets, 32)
    g_scores = np.concatenate(
        [_g_statistic(counts[:, chunk], max_counts) for chunk in chunks]
    )
    num_features = min(
        max(np.count_nonzero(g_scores >= _G_TEST_CRITICAL_VALUE), _MIN_FEATURES),
        max_features,
    )
    buckets = np.sort(
        nonzero_buckets[np.argsort(-g_scores, kind="stable")[:num_features]]
    )
    clean_rate, toxic_rate = (
        counts[:, buckets] + class_sizes / class_sizes.sum()
    ) / max_counts
    return ToxicityModel(ngrams, buckets, np.log(toxic_rate / clean_rate))


def _build_scaled_features(
    labelled_df: DataFrame, nb_model: ToxicityModel
) -> DataFrame:
    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(nb_model)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                indices, values, bounds = extractor.read(batch["text"][chunk])
                labels = batch["label"][chunk]
                offsets = bounds.astype(np.int32)
                # Matches VectorUDT's serialized layout for a Spark ML sparse vector.
                vector_fields = {
                    "type": np.zeros(len(labels), np.int8),
                    "size": np.full(len(labels), len(nb_model.buckets), np.int32),
                    "indices": pa.ListArray.from_arrays(
                        offsets, indices.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(offsets, values),
                }
                vectors = pa.StructArray.from_arrays(
                    vector_fields.values(), list(vector_fields)
                )
                yield pa.record_batch([labels, vectors], ["label", "features"])

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return labelled_df.mapInArrow(to_vectors, schema)


def attach_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "toxic",
) -> DataFrame:
    """Inner join documents to their labels, keeping the maximum label per document."""
    max_label = F.max(F.col(label_column).cast("int")).alias(label_column)
    deduped_labels = saved(labels.groupBy(id_column).agg(max_label).dropna(), "labels")
    return docs.drop(label_column).join(broadcast_if_small(deduped_labels), id_column)


def train_toxicity(
    examples: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    ngrams: NgramConfig = NGRAMS,
    max_features: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on the text of all labelled rows. Label 0 is clean, above 0 is toxic.

    The model keeps up to ``max_features`` of the most discriminative n-grams. ``penalty`` is the
    L2 regularization strength relative to the summed loss.

    Rows with a null label are ignored, and duplicate rows are all counted. If either class is
    missing or no n-grams are found, the model predicts a constant: the smoothed fraction of toxic
    examples, which is 0.1 if there are no examples.
    """
    label = (F.col(label_column).cast("double") > 0).cast("int")
    training_df = examples.select(
        label.alias("label"), sanitize_text(text_column).alias("text")
    ).dropna()
    with IntermediateTables(examples.sparkSession, "toxicity") as intermediates:
        labelled_df = intermediates.save(training_df)
        class_sizes = dict(labelled_df.groupBy("label").count().collect())
        num_clean = class_sizes.get(0, 0)
        num_toxic = class_sizes.get(1, 0)
        if num_clean and num_toxic:
            nb_model = _fit_naive_bayes(
                labelled_df, np.array([[num_clean], [num_toxic]]), ngrams, max_features
            )
        if not (num_clean and num_toxic and len(nb_model.buckets)):
            prior_odds = (num_toxic + 0.1) / (num_clean + 0.9)
            return ToxicityModel(
                ngrams, np.empty(0, np.int64), np.empty(0), np.log(prior_odds)
            )
        estimator = LogisticRegression(
            regParam=penalty / (num_clean + num_toxic),
            standardization=False,
            maxIter=40,
            tol=1e-5,
        )
        lr_model = estimator.fit(
            intermediates.save(_build_scaled_features(labelled_df, nb_model))
        )
    weights = nb_model.weights * lr_model.coefficients.toArray()
    return replace(nb_model, weights=weights, intercept=lr_model.intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the probability (0 to 1) that each text, taken as a whole, is toxic.

    Null and empty texts score the same as texts with none of the model's n-grams. Identical texts
    get identical scores, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = _FeatureExtractor(model)
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                indices, values, bounds = extractor.read(texts[chunk])
                weighted_sums = np.bincount(
                    bounds_to_row_indices(bounds), values, len(bounds) - 1
                )
                yield pa.array(
                    np.exp(-np.logaddexp(0, -model.intercept - weighted_sums))
                )

    return docs.withColumn(
        score_column, predict_proba.asNondeterministic()(sanitize_text(text_column))
    )
