"""PySpark back-office jobs for a multi-tenant legal document review platform."""

from casewright.operators.tags import Choice
from casewright.settings import BatesColumns, BillingRules, CatalogRules, Period
from casewright.sources.servers import ServerTables
from casewright.sources.tables import CatalogTables, FolderTables, WorkspaceTables
from casewright.sources.warehouse import Warehouse

__all__ = [
    "BatesColumns",
    "BillingRules",
    "CatalogRules",
    "CatalogTables",
    "Choice",
    "FolderTables",
    "Period",
    "ServerTables",
    "Warehouse",
    "WorkspaceTables",
]
