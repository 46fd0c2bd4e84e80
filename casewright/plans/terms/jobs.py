"""The job that saves the results of search-term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewright.functions.columns import Ids, filter_by_ids
from casewright.operators import terms
from casewright.sources.schemas import REPORT_KEY
from casewright.sources.scratch import materialize
from casewright.sources.warehouse import Snapshot, Warehouse

HIT_COUNTS = "term_hit_counts"
TERM_LISTS = "term_lists"


def publish_term_reports(
    warehouse: Warehouse,
    reports: DataFrame | str | Ids = None,
    run_id: str | None = None,
) -> Snapshot:
    """Save each report's count of matching control numbers and the terms that hit each one.

    ``reports`` is a DataFrame of workspace and report ids, a report name prefix, or a list of
    report ids. Defaults to all reports.
    """
    run = warehouse.begin(run_id, reports=reports)
    links = run.base["term_links"]
    if isinstance(reports, str):
        reports = terms.find_reports(run.base["case_artifacts"], reports)
    if isinstance(reports, DataFrame):
        links = links.join(reports.select(*REPORT_KEY), REPORT_KEY, "left_semi")
    else:
        links = filter_by_ids(links, "report_id", reports)
    hits = terms.resolve_term_hits(
        links, run.base["case_artifacts"], run.base["case_documents"]
    )
    hits = materialize(hits.drop("term_id", "doc_id"), "hits")
    run.save_all(
        {
            HIT_COUNTS: terms.count_hits_per_report(hits),
            TERM_LISTS: terms.list_terms_per_document(hits),
        }
    )
    return run.publish()
