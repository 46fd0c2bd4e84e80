"""The command line: run a job, start a stream, produce a report or read a saved table."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casewright.operators.tags import Choice, Tag
from casewright.plans.audit import jobs as audit
from casewright.plans.billing import collection
from casewright.plans.billing import jobs as billing
from casewright.plans.catalog import jobs as catalog
from casewright.plans.documents import jobs as documents
from casewright.plans.handover import jobs as handover
from casewright.plans.productions import jobs as productions
from casewright.plans.terms import jobs as terms
from casewright.reports import REPORTS
from casewright.session import build_session
from casewright.settings import BillingRules, Period
from casewright.sources.layout import write_partitioned
from casewright.sources.packages import PackageVerificationError
from casewright.sources.schemas import SCHEMAS
from casewright.sources.servers import ServerTables
from casewright.sources.tables import CatalogTables, FolderTables, Tables
from casewright.sources.warehouse import (
    ConcurrentRun,
    RunAlreadyPublished,
    Snapshot,
    Warehouse,
    edits_of,
)
from casewright.streaming import audit as audit_streams
from casewright.streaming import usage as usage_streams
from casewright.streaming.feeds import read_folder_stream

JOBS = {
    "monthly_billing": billing.run_monthly_billing,
    "post_usage": billing.post_usage,
    "collect_server_usage": collection.collect_server_usage,
    "open_month": billing.open_month,
    "sync_registry": billing.sync_registry,
    "refresh_linked_split": billing.refresh_linked_split,
    "close_workspaces": billing.close_workspaces,
    "hand_over_workspaces": handover.hand_over_workspaces,
    "reconcile_catalog": catalog.reconcile_catalog,
    "add_clients_and_matters": catalog.add_clients_and_matters,
    "export_workspaces": catalog.export_workspace_load_file,
    "import_workspaces": catalog.import_workspace_load_file,
    "fill_dates": documents.fill_document_dates,
    "restore_dates": documents.restore_document_dates,
    "assemble_production": productions.assemble_next_production,
    "link_families": productions.link_production_families,
    "export_production_index": productions.export_production_index,
    "plan_image_relocation": productions.plan_image_relocation,
    "relocate_images": productions.relocate_images,
    "revert_image_relocation": productions.revert_image_relocation,
    "publish_term_reports": terms.publish_term_reports,
    "validate_audit": audit.validate_audit_payloads,
    "review_unauthorized_activity": audit.review_unauthorized_activity,
}

# Maps each stream name to its start function and the source table that defines its schema.
STREAMS = {
    "audit_ingest": (audit_streams.start_audit_ingest, "audit_records"),
    "latest_coding": (audit_streams.start_latest_coding, "audit_records"),
    "mass_edit_alerts": (audit_streams.start_mass_edit_alerts, "audit_records"),
    "review_sessions": (audit_streams.start_review_sessions, "audit_records"),
    "hosted_size": (usage_streams.start_hosted_size, "storage_stats"),
    "imaged_pages": (usage_streams.start_imaged_pages, "audit_records"),
    "translation_units": (usage_streams.start_translation_units, "case_artifacts"),
}


def _parse_period(text: str) -> Period:
    bounds = text.split("..")
    if all(len(bound) == len("yyyy-MM") for bound in bounds):
        return Period.months(*bounds)
    return Period(*map(datetime.fromisoformat, bounds))


def _parse_id_pairs(text: str) -> dict[int, int]:
    return dict(map(int, pair.split("=")) for pair in text.split(","))


def _parse_choice(text: str) -> Choice | None:
    pattern = r"(?:workspace|field|choice)_id=\d+|(?:field_)?name=.+"
    if not all(re.fullmatch(pattern, part) for part in text.split(",")):
        return None
    pairs = (part.split("=", 1) for part in text.split(","))
    return Choice(
        **{key: int(value) if key.endswith("_id") else value for key, value in pairs}
    )


def _parse_tag(text: str) -> Tag:
    choices = [_parse_choice(part) for part in text.split(";")]
    return choices if all(choices) else text


def _make_overrides_loader(defaults: object) -> Callable[[str], object]:
    return lambda path: replace(
        defaults, **json.loads(Path(path).read_text(encoding="utf-8"))
    )


_ID_LIST_OPTION = {"type": int, "nargs": "+", "metavar": "ID"}
_TAG_OPTION = {
    "type": _parse_tag,
    "help": "a choice's name, or KEY=VALUE,... of name, field_name, choice_id, field_id and "
    "workspace_id; put ';' between several of those",
}

# argparse settings for job, stream and report parameters, keyed by parameter name.
_OPTIONS = {
    "month": {
        "type": _parse_period,
        "help": "yyyy-MM, or a billing cycle as FIRST..LAST in ISO times",
    },
    "period": {
        "type": _parse_period,
        "help": "yyyy-MM, or FIRST..LAST as months or ISO times",
    },
    "rules": {"help": "JSON file with the rules that differ from the defaults"},
    "columns": {
        "help": "JSON file with the Bates column names that differ from the defaults"
    },
    "run_id": {"help": "names the run; give it again to finish a stopped run"},
    "measures": {"nargs": "+", "choices": billing.METERED_MEASURES},
    "loaded_before": {
        "type": datetime.fromisoformat,
        "help": "ignore rows that arrived later",
    },
    "closed_at": {
        "type": datetime.fromisoformat,
        "help": "when the month was first posted",
    },
    "moment": {"type": datetime.fromisoformat, "help": "ISO time"},
    "workspaces": _ID_LIST_OPTION,
    "workspace_ids": _ID_LIST_OPTION,
    "report_ids": _ID_LIST_OPTION,
    "user_ids": _ID_LIST_OPTION,
    "field_ids": _ID_LIST_OPTION,
    "chosen": {"type": _parse_id_pairs, "help": "WORKSPACE=PRODUCTION,..."},
    "archive": {"action": "store_true", "help": "archive instead of deleting"},
    "strict": {"action": "store_true", "help": "fail on malformed XML"},
    "search": {"help": "SQL condition that selects documents"},
    "path": {"help": "load file, or folder of its volumes"},
    "backup_id": {"help": "run id of the date fill"},
    "relocation_id": {"help": "run id of the relocation"},
    "root": {"help": "folder of the workspace tables, stored per server"},
    "destination": {"help": "folder to write the packages to"},
    "tag": _TAG_OPTION,
    "responsive": _TAG_OPTION,
    "privileged": _TAG_OPTION,
    "choice": {"help": "name of a choice"},
    "prefix": {"help": "folder of the replacement images"},
    "text": {"help": "text to look for"},
    "name_start": {"help": "start of the search-term reports' names"},
    "reports": {"help": "start of the search-term reports' names"},
    "threshold": {"type": float, "help": "lowest score to report"},
    "min_documents": {"type": int, "help": "documents in a window that raise an alert"},
    "buckets": {
        "type": int,
        "help": "key buckets of the saved state; fixed by the first batch",
    },
    "interval": {"help": "keep running at this interval, such as '5 minutes'"},
}


def _add_commands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable],
    *parents: argparse.ArgumentParser,
) -> None:
    commands = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in functions.items():
        description = re.sub(":func:|`", "", inspect.getdoc(function))
        summary = description.splitlines()[0]
        command = commands.add_parser(
            name, help=summary, description=description, parents=parents
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in _OPTIONS:
                continue
            option = dict(
                _OPTIONS[parameter.name], required=parameter.default is parameter.empty
            )
            if parameter.name in ("rules", "columns"):
                option["type"] = _make_overrides_loader(parameter.default)
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(flag, default=argparse.SUPPRESS, **option)


def _build_location_parser(
    flag: str, description: str, required: bool
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, required=required, metavar="FOLDER", help=description)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    data = argparse.ArgumentParser(add_help=False)
    input_group = data.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data", metavar="FOLDER", help="the input tables")
    input_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="read them from a Spark catalog"
    )
    data.add_argument(
        "--servers", metavar="FOLDER", help="workspace tables, stored per server"
    )
    warehouse = _build_location_parser("--warehouse", "where saved tables live", True)
    optional_warehouse = _build_location_parser(
        "--warehouse", "prefer the tables saved here to the input tables", False
    )
    out = _build_location_parser(
        "--out", "write the result to this new folder as Parquet", False
    )
    feed = _build_location_parser("--feed", "where Parquet files are delivered", True)
    stream_functions = {
        name: start_stream for name, (start_stream, _) in STREAMS.items()
    }

    parser = argparse.ArgumentParser(prog="casewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    _add_commands(
        subparsers.add_parser("job", help="change saved tables"),
        JOBS,
        data,
        warehouse,
        out,
    )
    _add_commands(
        subparsers.add_parser("stream", help="follow a feed"),
        stream_functions,
        data,
        warehouse,
        feed,
    )
    _add_commands(
        subparsers.add_parser("report", help="change nothing"),
        REPORTS,
        data,
        optional_warehouse,
        out,
    )
    table_parser = subparsers.add_parser(
        "table", help="read a saved table", parents=[data, warehouse, out]
    )
    table_parser.add_argument("name")
    partition_out = _build_location_parser(
        "--out", "the new folder of input tables", True
    )
    subparsers.add_parser(
        "partition",
        help="copy the inputs to a faster layout",
        parents=[data, partition_out],
    )
    parser.set_defaults(warehouse=None)
    return parser


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _get_saved_table(snapshot: Snapshot, name: str) -> DataFrame:
    if name not in snapshot and edits_of(name) not in snapshot:
        raise ValueError(
            f"no table {name!r} is saved; there are: {', '.join(snapshot.tables)}"
        )
    return snapshot[name]


def _load_inputs(spark: SparkSession, args: argparse.Namespace) -> Tables:
    central_tables = (
        CatalogTables(spark, args.catalog)
        if args.catalog
        else FolderTables(spark, args.data)
    )
    if not args.servers:
        return central_tables
    rules = getattr(args, "rules", BillingRules())
    is_metering = args.kind == "job" and args.name in ("monthly_billing", "post_usage")
    apps = [rules.processing_app, rules.translation_app] if is_metering else None
    return ServerTables(central_tables, args.servers, apps)


def _run(args: argparse.Namespace) -> None:
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    spark = build_session()
    inputs = _load_inputs(spark, args)
    warehouse = Warehouse(spark, args.warehouse, inputs) if args.warehouse else None

    if args.kind == "report":
        tables = warehouse.current() if warehouse else inputs
        _write_or_show(REPORTS[args.name](spark, tables, **options), args.out)
    elif args.kind == "table":
        _write_or_show(_get_saved_table(warehouse.current(), args.name), args.out)
    elif args.kind == "partition":
        write_partitioned(inputs, FolderTables(spark, args.out))
    elif args.kind == "stream":
        start_stream, source_table = STREAMS[args.name]
        stream_df = read_folder_stream(spark, args.feed, SCHEMAS[source_table])
        start_stream(stream_df, warehouse, **options).awaitTermination()
    else:
        result = JOBS[args.name](warehouse, **options)
        if isinstance(result, DataFrame):
            _write_or_show(result, args.out)
        _print_export_paths(warehouse.current())


def _print_export_paths(snapshot: Snapshot) -> None:
    print(f"published run {snapshot.run_id} as version {snapshot.version}")
    print("tables written:", ", ".join(filter(snapshot.wrote, snapshot.tables)))
    for name in snapshot.exports:
        print(f"{name}: {snapshot.export_path(name)}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Expected errors exit with a one-line message and a non-zero status."""
    try:
        _run(build_parser().parse_args(arguments))
    except (
        RunAlreadyPublished,
        ConcurrentRun,
        PackageVerificationError,
        ValueError,
    ) as error:
        raise SystemExit(f"casewright: {error}") from error
