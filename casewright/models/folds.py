"""Deterministic train/test split of documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import is_true

HOLDOUT_MODULUS = 5


def assign_fold(is_labelled: Column) -> Column:
    """Return ``train``, ``test`` or ``unlabelled``. Splitting by id keeps the folds stable."""
    return (
        F.when(~is_true(is_labelled), "unlabelled")
        .when(F.col("artifact_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
