"""Registry of all queries by name, used by the CLI and by tools that run every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casewright.models import queries as models
from casewright.plans.audit import queries as audit
from casewright.plans.billing import queries as billing
from casewright.plans.catalog import queries as catalog
from casewright.plans.documents import queries as documents
from casewright.plans.handover import queries as handover
from casewright.plans.productions import queries as productions
from casewright.plans.terms import queries as terms
from casewright.streaming import queries as streams

_QUERY_MODULES = (
    billing,
    catalog,
    documents,
    productions,
    terms,
    audit,
    handover,
    streams,
    models,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
