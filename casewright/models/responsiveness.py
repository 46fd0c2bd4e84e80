"""Predict the probability that a document is responsive from its search term hits.

The model is naive Bayes over term texts, which recur across workspaces. It is count-based, so
fitting takes a single aggregation instead of multiple passes, with no limit on vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import is_one_of, text_key
from casewright.models.folds import assign_fold
from casewright.operators.artifacts import find_choices_by_name
from casewright.operators.tags import CHOICE_KEY, explode_document_tags
from casewright.operators.terms import with_term_names
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE
from casewright.sources.scratch import materialize

# Smoothing strength: the pseudo-count of documents added to each term, at the base rate.
PRIOR_DOCUMENTS = 4


def label_documents(
    documents: DataFrame,
    artifacts: DataFrame,
    positive: str = "Responsive",
    negative: str = "Not Responsive",
) -> DataFrame:
    """Return each document's ``responsive`` label and ``fold``.

    The label is null for documents tagged with both choices or with neither.
    """
    is_positive = is_one_of("choice_name", [positive])
    label = F.when(
        F.bool_and(is_positive) == F.bool_or(is_positive), F.bool_or(is_positive)
    )
    labels = (
        explode_document_tags(documents)
        .join(find_choices_by_name(artifacts, positive, negative), CHOICE_KEY)
        .groupBy(*ARTIFACT_KEY)
        .agg(label.alias("responsive"))
    )
    labelled = documents.select(*ARTIFACT_KEY).join(labels, ARTIFACT_KEY, "left")
    return labelled.withColumn("fold", assign_fold(F.col("responsive").isNotNull()))


def document_terms(links: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return one row per document and distinct normalized ``term`` that hits it."""
    return (
        with_term_names(links, artifacts)
        .filter(F.col("term").isNotNull())
        .select(
            WORKSPACE,
            F.col("doc_id").alias("artifact_id"),
            text_key("term").alias("term"),
        )
        .distinct()
    )


@dataclass(frozen=True)
class ResponsivenessModel:
    """Base log odds for a document with no hits, plus an additive ``weight`` per term."""

    base_log_odds: float
    term_weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, terms: DataFrame) -> ResponsivenessModel:
        """Fit on documents with a ``responsive`` label and their :func:`document_terms`."""
        responsive = F.col("responsive")
        positives, total = labelled.agg(F.count_if(responsive), F.count("*")).first()
        base_rate = (positives + 1) / (total + 2)
        base_log_odds = math.log(base_rate / (1 - base_rate))
        odds = (F.count_if(responsive) + PRIOR_DOCUMENTS * base_rate) / (
            F.count_if(~responsive) + PRIOR_DOCUMENTS * (1 - base_rate)
        )
        # Decimal sums are exact, so identical term sets get the same score in any row order.
        weight = (F.log(odds) - base_log_odds).cast("decimal(8,5)").alias("weight")
        weights = terms.join(labelled, ARTIFACT_KEY).groupBy("term").agg(weight)
        return cls(base_log_odds, materialize(weights, "term-weights"))

    def score(self, documents: DataFrame, terms: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1. Terms not seen in training are ignored."""
        weight_sums = (
            terms.join(self.term_weights, "term")
            .groupBy(*ARTIFACT_KEY)
            .agg(F.sum("weight").cast("double").alias("evidence"))
        )
        log_odds = F.zeroifnull("evidence") + self.base_log_odds
        score = (1 / (1 + F.exp(-log_odds))).alias("score")
        return documents.join(weight_sums, ARTIFACT_KEY, "left").select(
            *documents.columns, score
        )
