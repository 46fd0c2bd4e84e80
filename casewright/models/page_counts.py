"""Estimate a document's imaged page count from the size and type of its native files.

Page count follows a power law in file size, with a scale that depends on the file type. The model
is therefore a closed-form log-log linear regression per extension, shrunk towards the global fit
for extensions with few documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import file_extension
from casewright.models.folds import assign_fold
from casewright.settings import NATIVE_FILE
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE
from casewright.sources.scratch import materialize

# Weight of the global fit as a prior for each extension, expressed as a number of documents.
PRIOR_DOCUMENTS = 1.0

# Sentinel extension for documents with no native file of known size; real ones start with a dot.
NO_NATIVE = "none"

# Caps predictions, since a fit on very few documents can extrapolate without bound.
MAX_PAGES = 1e7


def native_features(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Return each document's ``native_bytes``, ``fold`` and largest native file's ``extension``."""
    largest_file = F.max(
        F.struct("size_bytes", file_extension("file_name").alias("extension"))
    )
    natives = (
        files.filter(
            (F.col("file_type") == NATIVE_FILE) & F.col("size_bytes").isNotNull()
        )
        .groupBy(WORKSPACE, F.col("doc_id").alias("artifact_id"))
        .agg(
            F.sum("size_bytes").alias("native_bytes"),
            largest_file["extension"].alias("extension"),
        )
    )
    extension = F.when(F.col("native_bytes").isNull(), NO_NATIVE).otherwise(
        F.col("extension")
    )
    return documents.join(natives, ARTIFACT_KEY, "left").select(
        *ARTIFACT_KEY,
        "image_count",
        "native_bytes",
        assign_fold(F.col("image_count") >= 1).alias("fold"),
        extension.alias("extension"),
    )


def _log_size() -> Column:
    return F.log(F.greatest("native_bytes", F.lit(1)))


@dataclass(frozen=True)
class PageCountModel:
    """Per-extension coefficients, with a global ``intercept`` and ``slope`` for unseen extensions."""

    intercept: float
    slope: float
    by_extension: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> PageCountModel:
        """Fit on :func:`native_features` output for documents with an image count of at least 1."""
        x, y = _log_size(), F.log("image_count")
        x_or_null = F.when(F.col("native_bytes").isNotNull(), x)
        intercept, slope = training_df.agg(
            F.coalesce(F.regr_intercept(y, x_or_null), F.avg(y), F.lit(0.0)),
            F.zeroifnull(F.regr_slope(y, x_or_null)),
        ).first()
        extension_slope = (F.regr_sxy(y, x) + PRIOR_DOCUMENTS * slope) / (
            F.regr_sxx(y, x) + PRIOR_DOCUMENTS
        )
        smoothed_mean_y = (
            F.sum(y) + PRIOR_DOCUMENTS * (intercept + slope * F.avg(x))
        ) / (F.count("*") + PRIOR_DOCUMENTS)
        coefficients = training_df.groupBy("extension").agg(
            (smoothed_mean_y - extension_slope * F.avg(x)).alias("intercept"),
            extension_slope.alias("slope"),
        )
        return cls(intercept, slope, materialize(coefficients, "page-lines"))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_pages`` (at least 1) to the output of :func:`native_features`."""
        log_pages = F.coalesce(
            F.col("intercept") + F.col("slope") * _log_size(),
            self.intercept + self.slope * _log_size(),
        )
        pages = F.least(F.greatest(F.exp(log_pages), F.lit(1.0)), F.lit(MAX_PAGES))
        joined_df = features.join(self.by_extension, "extension", "left")
        return joined_df.select(*features.columns, pages.alias("predicted_pages"))
