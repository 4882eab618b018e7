"""Command-line interface for built-in queries and the jobs that maintain persistent tables."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from fleetscope.audit.activity import actor_activity
from fleetscope.audit.archive import KEEP_DAYS, Archive
from fleetscope.audit.files import load_folders
from fleetscope.audit.job import AuditJob, of_instance
from fleetscope.audit.log import RunLog
from fleetscope.audit.phases import PhaseLog, update_status_table
from fleetscope.audit.rules import LAYERS, RuleBook
from fleetscope.audit.runs import RunSet
from fleetscope.functions.times import SECONDS_PER_HOUR, timestamp_literal
from fleetscope.history import reports
from fleetscope.history.families import FAMILIES
from fleetscope.history.tables import APPLICATION_TABLES, RETENTION_DAYS, History
from fleetscope.loading.files import export_table, load_files
from fleetscope.loading.live_tables import copy_live_table
from fleetscope.policies.configuration import CURRENT, DESIRED, configuration
from fleetscope.policies.script import PolicyScripts
from fleetscope.registry import QUERIES, Query
from fleetscope.session import get_session
from fleetscope.sources.delimited import CSV_DIALECT, Dialect
from fleetscope.sources.inputs import Selection, read_input
from fleetscope.sources.live import Fleet, LiveDatabase
from fleetscope.sources.store import Store
from fleetscope.statements.capture import SlowStatementLog
from fleetscope.streaming.audit import AuditStream
from fleetscope.streaming.counters import TableDeltaStream, WaitSummaryStream
from fleetscope.streaming.feeds import BatchHandler, FileStreamSource
from fleetscope.streaming.snapshots import make_history_handler
from fleetscope.streaming.statements import SlowStatementStream
from fleetscope.trends.baseline import Baseline

Command = Callable[[Namespace], DataFrame | None]

_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
}
_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see the command 'list'"},
    "--set": {"action": "append", "default": [], "metavar": "PARAMETER=VALUE"},
    "--data": {
        "required": True,
        "help": "folder with the input tables, as NAME.parquet",
    },
    "--store": {"required": True, "help": "catalog database for the job's tables"},
    "--databases": {
        "type": Path,
        "required": True,
        "help": "JSON file; see the README",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "--family": {
        "action": "append",
        "default": [],
        "choices": FAMILIES,
        "help": "default: all",
    },
    "--host": {"action": "append", "default": [], "help": "default: all"},
    "--since": {**_TIME, "help": "first poll time to take"},
    "--before": {**_TIME, "help": "first poll time to leave out"},
    "--schema": {"help": "table schema; empty for all"},
    "--table": {"help": "table name"},
    "--member": {"type": int},
    "--as-of": {**_TIME, "help": "default: now"},
    "--days": {"type": int, "help": "days to keep (default: %(default)s)"},
    "--server": {"help": "default: all"},
    "--instance": {"help": "default: all"},
    "--run-time": {**_TIME, "required": True},
    "--layer": {"choices": LAYERS, "required": True},
    "stored_table": {"help": "a table of the store"},
    "--where": {"required": True, "help": "SQL condition on the rows to delete"},
    "--seconds": {
        "type": int,
        "default": SECONDS_PER_HOUR,
        "help": "period (default: an hour)",
    },
    "--extracts": {
        "help": "folder with a folder per run, read in place of audit_records"
    },
    "--database": {"help": "default: all"},
    "--files": {"required": True, "help": "folder of delimited files"},
    "--columns": {"required": True, "help": "such as 'id bigint, name string'"},
    "--mode": {"choices": ("replace", "append"), "required": True},
    "--separator": {"default": CSV_DIALECT.separator},
    "--quote": {"default": CSV_DIALECT.quote},
    "--sort-by": {"action": "append", "default": [], "metavar": "COLUMN"},
    "--inbox": {"required": True, "help": "folder with a subfolder per input table"},
    "--progress": {
        "required": True,
        "help": "shared folder for the stream's checkpoints",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, stop when the inbox is worked off"
    },
}
_OBJECT_OPTIONS = "--host --schema --table --member"
_STREAM_OPTIONS = "--store --inbox --progress --interval"
_COMMANDS: list[tuple[Command, list[str], dict]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options, defaults in _COMMANDS:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, fail=subparser.error, **defaults)
    args = parser.parse_args(argv)
    result = args.command(args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _command(options: str = "", **defaults: object) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, options.split(), defaults))
        return command

    return register


@_command()
def _list(args: Namespace) -> None:
    """List the built-in queries and their parameters."""
    for name, query in QUERIES.items():
        settings = "".join(
            f" [{p.name}={p.default}]" for p in _get_query_parameters(query)
        )
        print(f"{name}{settings}\n    {query.__doc__}")


@_command("name --data --set --output")
def _query(args: Namespace) -> DataFrame:
    """Run a built-in query."""
    query = QUERIES[args.name]
    parameter_types = {
        parameter.name: parameter.annotation
        for parameter in _get_query_parameters(query)
    }
    parameters = {}
    for setting in args.set:
        name, _, raw_value = setting.partition("=")
        try:
            parameters[name] = _PARSERS.get(parameter_types[name], str)(raw_value)
        except (KeyError, ValueError):
            args.fail(f"{args.name} does not accept {setting}")
    return query(_get_spark_session(args), args.data, **parameters)


@_command(
    f"--store --data --family --since --before {_OBJECT_OPTIONS}",
    schema=APPLICATION_TABLES.schema,
)
def _history_collect(args: Namespace) -> None:
    """Load samples into the history tables."""
    history = History(_get_store(args), args.family)
    sample_filter = replace(
        _build_object_selection(args), since=args.since, before=args.before
    )
    history.collect(
        {name: _read_input_table(args, name) for name in history.sources}, sample_filter
    )


@_command(
    f"--store --databases --family --as-of {_OBJECT_OPTIONS}",
    schema=APPLICATION_TABLES.schema,
)
def _history_poll(args: Namespace) -> None:
    """Poll counters from live databases into the history tables."""
    with _open_fleet(args) as fleet:
        History(_get_store(args), args.family).collect_live(
            fleet, _get_as_of(args), _build_object_selection(args)
        )


@_command("--store --host --since --before --output")
def _history_tables(args: Namespace) -> DataFrame:
    """Report daily read, write and lock activity per table from the history."""
    return reports.table_activity(
        History(_get_store(args), ["tables"]), _build_poll_selection(args)
    )


@_command("--store --host --since --before --seconds --output")
def _history_health(args: Namespace) -> DataFrame:
    """Report workload, waits, restarts and backup age per host and period from the history."""
    history = History(_get_store(args), ["database"])
    return reports.database_health(history, [args.seconds], _build_poll_selection(args))


@_command("--store --family --output")
def _history_inventory(args: Namespace) -> DataFrame:
    """Count history rows and polls per family, host and day."""
    return (
        History(_get_store(args), args.family)
        .inventory()
        .orderBy("family", "hostname", "dt")
    )


@_command("--store --family --as-of --days", days=RETENTION_DAYS)
def _history_expire(args: Namespace) -> None:
    """Delete history older than the retention period."""
    History(_get_store(args), args.family).expire(_get_as_of(args).date(), args.days)


@_command("--store --family")
def _history_reset(args: Namespace) -> None:
    """Truncate the history tables."""
    History(_get_store(args), args.family).reset()


@_command("--store --family")
def _history_drop(args: Namespace) -> None:
    """Drop the history tables."""
    History(_get_store(args), args.family).drop()


@_command("--store --data --before")
def _baseline_capture(args: Namespace) -> None:
    """Save each host's latest poll of table counters as the baseline."""
    Baseline(_get_store(args)).capture(
        _read_input_table(args, "table_samples"), args.before
    )


@_command(f"--store --data {_OBJECT_OPTIONS} --output")
def _baseline_report(args: Namespace) -> DataFrame:
    """Report table counter deltas since the baseline."""
    return Baseline(_get_store(args)).report(
        _read_input_table(args, "table_samples"), _build_object_selection(args)
    )


@_command("--store")
def _baseline_reset(args: Namespace) -> None:
    """Clear the baseline."""
    Baseline(_get_store(args)).reset()


@_command("--store --data")
def _capture_slow(args: Namespace) -> None:
    """Capture slow statements and their arguments from monitor events."""
    SlowStatementLog(_get_store(args)).capture(
        _read_input_table(args, "monitor_events")
    )


@_command("stored_table --store --where")
def _purge(args: Namespace) -> None:
    """Delete rows matching a condition from a stored table."""
    removals = (
        _get_store(args).existing_table(args.stored_table).delete(expr(args.where))
    )
    print(f"{sum(removal.rows for removal in removals)} rows deleted")


@_command("stored_table --store --files --columns --mode --separator --quote")
def _table_load(args: Namespace) -> None:
    """Load delimited files into a table, quarantining malformed records."""
    store = _get_store(args)
    dialect = Dialect(args.separator, args.quote)
    schema = StructType.fromDDL(args.columns)
    load_files(store, args.stored_table, args.files, schema, args.mode, dialect)


@_command("stored_table --store --files")
def _table_export(args: Namespace) -> None:
    """Export a flat table to gzipped, delimited files."""
    df = _get_spark_session(args).table(_get_store(args).qualified(args.stored_table))
    export = export_table(df, args.files, args.stored_table)
    print(f"{export.rows} rows of {export.schema.toDDL()} in {export.files}")


@_command("stored_table --store --databases --sort-by")
def _table_copy(args: Namespace) -> None:
    """Copy a full table from live databases into the store."""
    with _open_fleet(args) as fleet:
        copy_live_table(fleet, _get_store(args), args.stored_table, args.sort_by)


@_command("--store --data --database --output")
def _policy_script(args: Namespace) -> DataFrame:
    """Write scripts that reconcile audit policies, and show the skipped changes."""
    policies = _read_input_table(args, "audit_policies")
    scripts = PolicyScripts(_get_store(args))
    configs = (
        configuration(policies, state, args.database) for state in (DESIRED, CURRENT)
    )
    scripts.write(*configs, args.database)
    return scripts.left_out.read()


@_command("--store --data --extracts --server --instance --output")
def _audit_load(args: Namespace) -> DataFrame:
    """Load new audit runs into the warehouse and resume incomplete ones."""
    job = AuditJob(_get_store(args), _load_audit_rules(args))
    runs = _read_input_table(args, "audit_runs")
    if args.extracts:
        return load_folders(job, args.extracts, runs, args.server, args.instance)
    return job.run(
        _read_input_table(args, "audit_records"), runs, args.server, args.instance
    )


@_command("--store --output")
def _audit_actors(args: Namespace) -> DataFrame:
    """Report daily activity per actor from the audit warehouse."""
    return actor_activity(
        _get_spark_session(args).table(_get_store(args).qualified("audit_warehouse"))
    )


@_command("--store --data --server --instance --output")
def _audit_ledger(args: Namespace) -> DataFrame:
    """Show the record counts logged by loads, per run and category."""
    log = RunLog(_get_store(args))
    runs = of_instance(
        _read_input_table(args, "audit_runs"), args.server, args.instance
    )
    return log.ledger(runs, _load_audit_rules(args))


@_command("--store --data --output")
def _audit_status(args: Namespace) -> DataFrame:
    """Update and show the load status of each instance."""
    store = _get_store(args)
    return update_status_table(
        store, PhaseLog(store).per_run(), _read_input_table(args, "audit_runs")
    )


@_command("--store --data --server --instance --run-time")
def _audit_publish(args: Namespace) -> None:
    """Publish staged runs that were held back for manual repair."""
    AuditJob(_get_store(args), _load_audit_rules(args)).release(_select_runs(args))


@_command("--store --data --server --instance --run-time --layer")
def _audit_rollback(args: Namespace) -> None:
    """Delete the selected runs' rows from all tables in a layer."""
    job = AuditJob(_get_store(args), _load_audit_rules(args))
    for table, row_count in sorted(
        job.roll_back(args.layer, _select_runs(args)).items()
    ):
        print(f"{table}: {row_count} rows removed")


@_command("--store --as-of --days", days=KEEP_DAYS)
def _audit_expire(args: Namespace) -> None:
    """Delete archived audit runs older than the retention period."""
    Archive(_get_store(args)).expire(_get_as_of(args), args.days)


@_command(f"{_STREAM_OPTIONS} --family")
def _stream_history(args: Namespace) -> None:
    """Stream incoming samples into the history tables."""
    history = History(_get_store(args), args.family)
    _run_streams(
        args,
        **{source: make_history_handler(history, source) for source in history.sources},
    )


@_command(_STREAM_OPTIONS)
def _stream_deltas(args: Namespace) -> None:
    """Compute deltas from incoming table samples."""
    _run_streams(args, table_samples=TableDeltaStream(_get_store(args)).handle)


@_command(f"{_STREAM_OPTIONS} --seconds")
def _stream_waits(args: Namespace) -> None:
    """Update the wait summary from incoming database samples."""
    _run_streams(
        args, db_samples=WaitSummaryStream(_get_store(args), args.seconds).handle
    )


@_command(_STREAM_OPTIONS)
def _stream_slow(args: Namespace) -> None:
    """Join incoming slow statements with their arguments."""
    _run_streams(args, monitor_events=SlowStatementStream(_get_store(args)).handle)


@_command(f"{_STREAM_OPTIONS} --data")
def _stream_audit(args: Namespace) -> None:
    """Stream incoming audit records into the warehouse."""
    stream = AuditStream(
        _get_store(args),
        _load_audit_rules(args),
        lambda: _read_input_table(args, "audit_runs"),
    )
    _run_streams(args, audit_records=stream.handle)


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query, eval_str=True).parameters.values())[2:]


def _get_spark_session(args: Namespace) -> SparkSession:
    """Return a session; commands with a store use the Hive metastore so their tables persist."""
    return get_session(
        {"spark.sql.catalogImplementation": "hive"} if "store" in args else None
    )


def _get_store(args: Namespace) -> Store:
    return Store(_get_spark_session(args), args.store)


def _get_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now()


def _build_poll_selection(args: Namespace) -> Selection:
    return Selection(args.host, args.since, args.before)


@contextmanager
def _open_fleet(args: Namespace) -> Iterator[Fleet]:
    """Yield the fleet, then exit with an error if any database could not be read."""
    databases = list(
        map(LiveDatabase.from_mapping, json.loads(args.databases.read_text()))
    )
    yield (fleet := Fleet(_get_store(args), databases))
    if fleet.failed_hosts:
        raise SystemExit(
            f"could not read {sorted(fleet.failed_hosts)}; see {fleet.failures.name}"
        )


def _build_object_selection(args: Namespace) -> Selection:
    return Selection(
        args.host, member=args.member, schema=args.schema, table=args.table
    )


def _read_input_table(args: Namespace, name: str) -> DataFrame:
    return read_input(_get_spark_session(args), args.data, name)


def _load_audit_rules(args: Namespace) -> RuleBook:
    return RuleBook(_read_input_table(args, "audit_categories"))


def _select_runs(args: Namespace) -> RunSet:
    runs = of_instance(
        _read_input_table(args, "audit_runs"), args.server, args.instance
    )
    return RunSet.of(
        runs.filter(col("audit_runtime") == timestamp_literal(args.run_time))
    )


def _run_streams(args: Namespace, **handlers: BatchHandler) -> None:
    """Run one streaming query per input table until all terminate or one fails."""
    active_queries = []
    for table, handler in handlers.items():
        source = FileStreamSource(
            table, f"{args.inbox}/{table}", f"{args.progress}/{table}", args.interval
        )
        active_queries.append(source.start(_get_spark_session(args), handler))
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
