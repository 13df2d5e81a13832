"""Medical and operational reporting for animal shelters, on Apache Spark."""

from __future__ import annotations

import json
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pawledger.adhoc.console import SqlConsole, describe_sql_catalog
from pawledger.audits.attrition import audit_attrition
from pawledger.audits.integrity import audit_foreign_keys
from pawledger.audits.mistyped import correct_surgery_names
from pawledger.catalog import QUERIES
from pawledger.functions.dates import ISO_TIME_FORMAT
from pawledger.incremental.diagnosis_counts import DiagnosisCounts
from pawledger.incremental.patients import ClinicPatients
from pawledger.incremental.status_intervals import StatusIntervals
from pawledger.operators.months import MonthRange
from pawledger.plans import (
    backfill,
    case_lists,
    handouts,
    monthly_run,
    reports,
    snapshots,
    tables,
)
from pawledger.rules import Rules
from pawledger.session import build_session
from pawledger.sinks.archive import Archive
from pawledger.sinks.layouts import Layout
from pawledger.sinks.sealed import SealedArchive, verify
from pawledger.sinks.spreadsheets import write_csv
from pawledger.sources import database, exports, ingest, landing
from pawledger.sources.operational import OPERATIONAL_SELECTS
from pawledger.sources.shelter import Shelter
from pawledger.sources.spellings import with_canonical_labels
from pawledger.storage import release_scratch
from pawledger.stores import by_animal
from pawledger.stores.clustered import ClusteredHistory
from pawledger.stores.death_review import Histories
from pawledger.streaming.aggregates import CurrentStatus, DailyDiagnoses
from pawledger.streaming.alerts import AcquiredInfections, ComplicationAlerts
from pawledger.streaming.clinic_counts import ClinicSurgeryCounts
from pawledger.streaming.courses import TreatmentCourses
from pawledger.streaming.foster import FosterDays
from pawledger.streaming.live_table import with_streaming_tables
from pawledger.streaming.overdue import OverdueSurgeries

LIVE_TABLES = {
    "daily-diagnoses": DailyDiagnoses,
    "current-status": CurrentStatus,
    "acquired-infections": AcquiredInfections,
    "complication-alerts": ComplicationAlerts,
    "treatment-courses": TreatmentCourses,
    "foster-days": FosterDays,
    "overdue-surgeries": OverdueSurgeries,
    "clinic-surgeries": ClinicSurgeryCounts,
}
INCREMENTAL_TABLES = {
    "diagnosis-counts": (DiagnosisCounts, Shelter.diagnoses),
    "status-intervals": (StatusIntervals, Shelter.stages),
    "clinic-patients": (ClinicPatients, lambda load: load.table("clinic_animal")),
}
PREVIEW_ROWS = 40


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, or else the command line, ask for."""
    options = _build_parser().parse_args(arguments)
    spark = build_session(options.master)
    try:
        options.run(spark, options)
    finally:
        release_scratch(spark)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write and archive some reports for one month."""
    shelter = _load_shelter(spark, options)
    if options.exports:
        shelter = exports.with_clinic_exports(shelter, options.exports)
    year = options.month.year
    month = options.month.month
    with_summary = not options.no_summary
    reports.run_reports(
        options.reports,
        shelter,
        options.output,
        year,
        month,
        with_summary,
        _build_rules(options),
    )


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the ten shelter reports for the month before the run date, skipping finished ones."""
    _show_preview(
        monthly_run.run_all(
            _load_shelter(spark, options),
            options.output,
            options.run_date,
            _build_rules(options),
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Archive some reports for a range of months, skipping finished ones."""
    shelter = _load_shelter(spark, options)
    months = MonthRange(options.first, options.last)
    backfill.backfill(
        options.reports,
        shelter,
        options.output,
        months,
        options.run_date,
        _build_rules(options),
    )


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Land the tables of the live database, whole or for a range of months."""
    properties = (
        json.loads(options.properties.read_text(encoding="utf-8"))
        if options.properties
        else {}
    )
    source = database.Database(
        options.url, properties, OPERATIONAL_SELECTS if options.operational else {}
    )
    _show_preview(
        database.extract(
            spark, source, options.output, MonthRange(options.first, options.last)
        )
    )


def _land(spark: SparkSession, options: Namespace) -> None:
    """Check extracted Parquet tables and land them by month."""
    source = Shelter.from_folder(spark, options.data, check_schemas=True)
    landing.land(source, options.output, MonthRange(options.first, options.last))


def _ingest_invoices(spark: SparkSession, options: Namespace) -> None:
    """Load the clinic's invoice exports and quarantine the unfit lines."""
    lines = ingest.ingest_invoices(
        spark, options.exports, options.output, options.date_format
    )
    _show_preview(lines.groupBy("reject_reason").count())


def _ingest_mixed_invoices(spark: SparkSession, options: Namespace) -> None:
    """Load invoice exports, each by the date format that fits it best, and report on the files."""
    _show_preview(
        ingest.ingest_invoices_with_format_detection(
            spark, options.exports, options.output, options.date_formats
        )
    )


def _ingest_patients(spark: SparkSession, options: Namespace) -> None:
    """Load the clinic's patient exports and quarantine the unfit lines."""
    _show_preview(
        ingest.ingest_patients(spark, options.exports, options.output)
        .groupBy("reject_reason")
        .count()
    )


def _stay_handout(spark: SparkSession, options: Namespace) -> None:
    """Write and archive the length-of-stay report as sorted CSV data sets for its dashboard."""
    shelter = _load_shelter(spark, options)
    month = options.month
    rows = handouts.export_length_of_stay(
        shelter, options.output, month.year, month.month, _build_rules(options)
    )
    _show_preview(rows.groupBy("handout").count())


def _case_lists(spark: SparkSession, options: Namespace) -> None:
    """Write the surgical and dental case lists that vets review."""
    months = MonthRange(options.first, options.last)
    case_lists.write_case_lists(
        _load_shelter(spark, options), options.output, months, _build_rules(options)
    )


def _audit_keys(spark: SparkSession, options: Namespace) -> None:
    """Count the ids that point at nothing, and write out their rows."""
    _show_preview(
        audit_foreign_keys(
            Shelter.from_folder(spark, options.data, check_schemas=True), options.output
        )
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Archive year-to-date snapshots of the diagnoses as known at each month's close, or reissue them."""
    shelter = Shelter.from_folder(spark, options.data, check_schemas=True)
    months = MonthRange(options.first, options.last or options.first)
    write = (
        snapshots.reissue_diagnoses if options.reissue else snapshots.archive_diagnoses
    )
    _show_preview(
        snapshots.describe_snapshots(write(shelter, options.output, months), months)
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the rows in the data folder, as one numbered load, into an incremental table."""
    table, rows_of = INCREMENTAL_TABLES[options.table]
    load = Shelter.from_folder(spark, options.data, check_schemas=True)
    table(spark, options.output).merge(options.load, rows_of(load))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table current from the files that arrive in <inbox>/<table>."""
    job = LIVE_TABLES[options.table]
    shelter = Shelter.from_folder(spark, options.data)
    if job is ClinicSurgeryCounts:
        invoices = exports.INVOICE_EXPORT.watch(
            spark, f"{options.inbox}/clinic_invoice"
        )
        live_table = ClinicSurgeryCounts(shelter, options.output, invoices)
    else:
        shelter = with_streaming_tables(
            shelter, **{table: f"{options.inbox}/{table}" for table in job.STREAMS}
        )
        live_table = job(shelter, options.output)
    live_table.start(options.every).awaitTermination()
    _show_preview(live_table.read())


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, and write its result to a new folder or show its first rows."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _ask(spark: SparkSession, options: Namespace) -> None:
    """Answer a question in SQL, and write the answer to a new folder or show its first rows."""
    console = SqlConsole(
        _load_shelter(spark, options),
        MonthRange(options.first, options.last),
        _build_rules(options),
    )
    _write_or_show(
        console.ask(options.question, dict(options.parameter)),
        options,
        in_own_order=True,
    )


def _store_by_animal(spark: SparkSession, options: Namespace) -> None:
    """Store visits, diagnoses and treatments as named tables that are bucketed by animal."""
    shelter = Shelter.from_folder(spark, options.data, check_schemas=True)
    by_animal.AnimalTables.store(shelter, options.output, prefix=options.prefix)


def _store_histories(spark: SparkSession, options: Namespace) -> None:
    """Store the status and location histories for lookups by animal and time."""
    Histories.store(
        Shelter.from_folder(spark, options.data, check_schemas=True), options.output
    )


def _look_up(spark: SparkSession, options: Namespace) -> None:
    """Find the rows of some animals or some period in a stored history."""
    found = ClusteredHistory(spark, options.history).lookup(
        options.animals, options.since, options.until
    )
    _write_or_show(found.rows, options)
    print(f"Read {found.reading.files_read} of {found.reading.files_stored} files.")


def _seal(spark: SparkSession, options: Namespace) -> None:
    """Archive a Parquet table with digests by year, month and day."""
    SealedArchive(spark, options.output).write(
        spark.read.parquet(options.table), options.time
    )


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Compare a copy with its sealed archive, write out the rows that differ, and fail if there are any."""
    archive = SealedArchive(spark, options.archive)
    copy = SealedArchive(spark, options.copy)
    found = verify(
        archive, copy.reseal() if options.reseal else copy, options.output, options.key
    )
    if found.damaged_days:
        _show_preview(found.differences.groupBy("archive_day", "fault").count())
        raise SystemExit(f"The copy differs on {len(found.damaged_days)} days.")


def _history(spark: SparkSession, options: Namespace) -> None:
    """Read all archived months of a report's table as one, whatever columns each had."""
    layout = Layout(options.columns, dict(options.renamed))
    _write_or_show(
        Archive(spark, options.archive, options.table).read_history(layout), options
    )


def _audit_attrition(spark: SparkSession, options: Namespace) -> None:
    """Write out the visits that the infection reports leave out of their intake cohort, with the reason."""
    months = MonthRange(options.first, options.last)
    _show_preview(
        audit_attrition(
            _load_shelter(spark, options),
            options.output,
            months,
            rules=_build_rules(options),
        )
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Copy a written table to a new folder of CSV files, for use in a spreadsheet."""
    write_csv(
        spark.read.parquet(options.table),
        options.output,
        options.order_by,
        dict(options.heading),
    )


def _load_shelter(spark: SparkSession, options: Namespace) -> Shelter:
    shelter = Shelter.from_folder(spark, options.data, check_schemas=True)
    if options.correct_typos is not None:
        shelter = correct_surgery_names(shelter, options.correct_typos)
    return with_canonical_labels(shelter) if options.ignore_case else shelter


def _build_rules(options: Namespace) -> Rules:
    return Rules(**{rule.name: getattr(options, rule.name) for rule in fields(Rules)})


def _write_or_show(
    rows: DataFrame, options: Namespace, in_own_order: bool = False
) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show_preview(rows, in_own_order)


def _show_preview(rows: DataFrame, in_own_order: bool = False) -> None:
    (rows if in_own_order else rows.orderBy(*range(1, len(rows.columns) + 1))).show(
        PREVIEW_ROWS, truncate=False
    )


def _month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not a month like 2025-09") from None


OPTIONAL_OUTPUT_COMMANDS = (_query, _ask, _look_up, _history)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pawledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], reads_tables: bool = True
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(run=run)
        if reads_tables:
            arguments.add_argument(
                "--data", required=True, help="folder of the Parquet tables"
            )
        arguments.add_argument(
            "--output",
            required=run not in OPTIONAL_OUTPUT_COMMANDS,
            help="folder to write to",
        )
        return arguments

    _add_loading_commands(command)
    _add_reporting_commands(command)
    _add_analysis_commands(command)
    _add_storage_commands(command)
    return parser


def _add_loading_commands(command: Callable[..., ArgumentParser]) -> None:
    extract = command(_extract, reads_tables=False)
    extract.add_argument("--url", required=True, help="JDBC address of the database")
    extract.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    extract.add_argument(
        "--operational",
        action="store_true",
        help="read the management software's own tables",
    )
    _add_month_arguments(extract, required=False)
    _add_month_arguments(command(_land), required=False)

    loads = [
        command(run, reads_tables=False)
        for run in (_ingest_invoices, _ingest_mixed_invoices, _ingest_patients)
    ]
    for load in loads:
        load.add_argument("--exports", required=True, help="folder of CSV exports")
    loads[0].add_argument(
        "--date-format", default=ISO_TIME_FORMAT, help="default: %(default)s"
    )
    loads[1].add_argument(
        "--date-formats",
        nargs="+",
        default=ingest.DATE_FORMATS,
        help="candidates, best first",
    )

    merge = command(_merge)
    merge.add_argument("table", choices=INCREMENTAL_TABLES)
    merge.add_argument(
        "--load",
        type=int,
        required=True,
        help="number of the load; a repeated one is skipped",
    )

    stream = command(_stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    stream.add_argument(
        "--every", help="keep running and look at this interval, like '5 minutes'"
    )


def _add_reporting_commands(command: Callable[..., ArgumentParser]) -> None:
    report = command(_report)
    report.add_argument("reports", nargs="+", choices=tables.DETAIL_TABLES)
    report.add_argument(
        "--month", type=_month, required=True, help="report month, like 2025-09"
    )
    report.add_argument(
        "--no-summary", action="store_true", help="skip the twelve-month tables"
    )
    report.add_argument(
        "--exports", help="folder of CSV exports to read the clinic's tables from"
    )
    _add_rule_arguments(report)

    handout = command(_stay_handout)
    lists = command(_case_lists)
    handout.add_argument(
        "--month", type=_month, required=True, help="report month, like 2025-09"
    )
    _add_month_arguments(lists, required=False)
    for arguments in (handout, lists):
        _add_rule_arguments(arguments)

    run_all = command(_run_all)
    past_months = command(_backfill)
    past_months.add_argument(
        "reports", nargs="+", choices=monthly_run.SCHEDULED_REPORTS
    )
    _add_month_arguments(past_months, required=True)
    for arguments in (run_all, past_months):
        arguments.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        _add_rule_arguments(arguments)

    snapshot = command(_snapshot)
    snapshot.add_argument(
        "--reissue", action="store_true", help="include what was entered late"
    )
    _add_month_arguments(snapshot, required=True)


def _add_analysis_commands(command: Callable[..., ArgumentParser]) -> None:
    command(_audit_keys)
    command(_query).add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of {', '.join(QUERIES)}"
    )

    ask = command(_ask)
    attrition = command(_audit_attrition)
    ask.epilog, ask.formatter_class = (
        describe_sql_catalog(),
        RawDescriptionHelpFormatter,
    )
    ask.add_argument(
        "question", help="a query in Spark SQL, in which :name stands for a parameter"
    )
    ask.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    for arguments in (ask, attrition):
        _add_month_arguments(arguments, required=False)
        _add_rule_arguments(arguments)

    export = command(_export, reads_tables=False)
    export.add_argument("table", help="folder of a report table or query result")
    export.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN[:desc]")
    export.add_argument(
        "--heading", nargs=2, action="append", default=[], metavar=("COLUMN", "HEADING")
    )


def _add_storage_commands(command: Callable[..., ArgumentParser]) -> None:
    command(_store_by_animal).add_argument(
        "--prefix", default=by_animal.TABLE_PREFIX, help="start of the tables' names"
    )
    command(_store_histories)
    look_up, seal, compare, history = (
        command(run, reads_tables=False) for run in (_look_up, _seal, _verify, _history)
    )

    look_up.add_argument("history", help="folder of one stored history")
    look_up.add_argument("--animals", nargs="+", type=int, metavar="ID")
    for bound in ("--since", "--until"):
        look_up.add_argument(
            bound,
            type=datetime.fromisoformat,
            help="a time like 2025-09-30T18:00, itself included",
        )

    seal.add_argument("table", help="Parquet file or folder to archive")
    seal.add_argument(
        "--time", required=True, help="column whose day a row is filed under"
    )

    compare.add_argument("archive", help="folder of the sealed archive")
    compare.add_argument("copy", help="folder of its copy")
    compare.add_argument(
        "--key",
        help="column that identifies a row, to tell a changed row from a lost one",
    )
    compare.add_argument(
        "--reseal",
        action="store_true",
        help="first take the copy's digests anew from its rows",
    )

    history.add_argument("archive", help="a report's archive folder")
    history.add_argument("table", help="name of one of its tables")
    history.add_argument(
        "--renamed", nargs=2, action="append", default=[], metavar=("FORMER", "LATER")
    )
    history.add_argument(
        "--columns",
        default="",
        help="columns that must be there, like 'animal_id bigint'",
    )


def _add_month_arguments(arguments: ArgumentParser, required: bool) -> None:
    arguments.add_argument(
        "--first", type=_month, required=required, help="first month, like 2025-01"
    )
    arguments.add_argument("--last", type=_month, help="last month")


def _add_rule_arguments(arguments: ArgumentParser) -> None:
    group = arguments.add_argument_group(
        "counting rules", "The README says what each one changes."
    )
    group.add_argument("--ignore-case", action="store_true")
    group.add_argument("--correct-typos", type=int, metavar="EDITS")
    for rule in fields(Rules):
        option = f"--{rule.name.replace('_', '-')}"
        if isinstance(rule.default, bool):
            group.add_argument(option, action="store_true")
        else:
            parse = (
                date.fromisoformat
                if isinstance(rule.default, date)
                else type(rule.default)
            )
            group.add_argument(
                option, type=parse, default=rule.default, help="default: %(default)s"
            )
