"""Forecasting and scoring queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.models import activity, page_counts, responsiveness, storage
from casewright.settings import DEFAULT_MONTH, Period
from casewright.sources.scratch import materialize
from casewright.sources.tables import Source, open_tables


def storage_forecast(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Forecast each workspace's peak storage for a month from its history, for client budgets."""
    return storage.forecast_peaks(open_tables(spark, source)["storage_stats"], month)


def responsiveness_model(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document by its search-term hits to prioritize likely responsive documents."""
    tables = open_tables(spark, source)
    artifacts = tables["case_artifacts"]
    labelled_df = responsiveness.label_documents(tables["case_documents"], artifacts)
    labelled_df = materialize(labelled_df, "labels")
    terms = materialize(
        responsiveness.document_terms(tables["term_links"], artifacts), "terms"
    )
    model = responsiveness.ResponsivenessModel.fit(
        labelled_df.filter(F.col("fold") == "train"), terms
    )
    return model.score(labelled_df, terms)


def imaging_page_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's page count from its native files, to quote imaging in advance."""
    tables = open_tables(spark, source)
    features = page_counts.native_features(
        tables["case_documents"], tables["case_files"]
    )
    features = materialize(features, "natives")
    model = page_counts.PageCountModel.fit(features.filter(F.col("fold") == "train"))
    return model.predict(features).drop("extension")


def unusual_reviewer_days(
    spark: SparkSession, source: Source, threshold: float = activity.SCORE_THRESHOLD
) -> DataFrame:
    """Rank the days on which a user's volume, edits or hours were far from their baseline."""
    tables = open_tables(spark, source)
    return activity.find_anomalous_days(
        tables["audit_records"], tables["platform_users"], threshold
    )
