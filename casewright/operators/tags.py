"""Resolve tags to choices, and filter and count documents by tag."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import all_of, any_of
from casewright.functions.text import is_one_of
from casewright.operators.artifacts import build_name_lookup, filter_by_kind
from casewright.sources.schemas import WORKSPACE

CHOICE_KEY = [WORKSPACE, "choice_id"]


@dataclass(frozen=True)
class Choice:
    """A filter that selects the choices matching every attribute that is set.

    Field and choice ids are only unique within a workspace.
    """

    name: str | None = None
    field_id: int | None = None
    choice_id: int | None = None
    workspace_id: int | None = None
    field_name: str | None = None

    def __post_init__(self) -> None:
        if self.name is None and self.choice_id is None:
            raise ValueError("a choice is given by its name or its choice_id")

    def matches(self) -> Column:
        """Return the filter predicate for choice artifacts with their parent's ``field_name``."""
        ids = {
            WORKSPACE: self.workspace_id,
            "parent_id": self.field_id,
            "artifact_id": self.choice_id,
        }
        conditions = [
            F.col(column) == value for column, value in ids.items() if value is not None
        ]
        names = {"artifact_name": self.name, "field_name": self.field_name}
        conditions += [
            is_one_of(col, [name]) for col, name in names.items() if name is not None
        ]
        return all_of(conditions)


# A document selector: a Choice, a choice name, or several Choices (e.g. one per workspace).
Tag = Choice | str | Sequence[Choice]

RESPONSIVE = Choice("Responsive", field_name="Responsiveness")
PRIVILEGED = Choice("Privileged", field_name="Privilege")


def resolve_tag_choices(artifacts: DataFrame, tag: Tag) -> DataFrame:
    """Return the workspace and ``choice_id`` of each choice that matches the tag."""
    tag = Choice(tag) if isinstance(tag, str) else tag
    selectors = [tag] if isinstance(tag, Choice) else tag
    choices = filter_by_kind(artifacts, "choice")
    if any(choice.field_name is not None for choice in selectors):
        fields = build_name_lookup(
            filter_by_kind(artifacts, "field"), "parent_id", "field_name"
        )
        choices = choices.join(fields, [WORKSPACE, "parent_id"], "left")
    matching = choices.filter(any_of(choice.matches() for choice in selectors))
    return matching.select(WORKSPACE, F.col("artifact_id").alias("choice_id"))


def explode_document_tags(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per distinct ``choice_id``."""
    return documents.withColumn("choice_id", F.explode(F.array_distinct("choice_ids")))


def tagged_documents(documents: DataFrame, artifacts: DataFrame, tag: Tag) -> DataFrame:
    """Return the documents that have the tag, with one row per matching ``choice_id``."""
    return explode_document_tags(documents).join(
        resolve_tag_choices(artifacts, tag), CHOICE_KEY, "left_semi"
    )


def count_tag_usage(documents: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Count the documents and pages tagged with each choice, including unused choices."""
    usage = (
        explode_document_tags(documents)
        .groupBy(*CHOICE_KEY)
        .agg(F.count("*").alias("doc_count"), F.sum("image_count").alias("page_count"))
    )
    choices = filter_by_kind(artifacts, "choice").select(
        WORKSPACE,
        F.col("artifact_id").alias("choice_id"),
        F.col("artifact_name").alias("choice_name"),
        "parent_id",
    )
    fields = build_name_lookup(artifacts, "parent_id", "field_name")
    return (
        choices.join(fields, [WORKSPACE, "parent_id"], "left")
        .join(usage, CHOICE_KEY, "left")
        .select(*CHOICE_KEY, "field_name", "choice_name", "doc_count", "page_count")
        .fillna(0, ["doc_count"])
    )
