"""Run the library's table and stream jobs from a shell or a scheduler.

A table is given as db.table. An address is a table, some of its partitions (db.table/p1,p2/tv),
or a path. Tables are those of the catalog that the Spark session is set up with.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Table
from quayside.errors import InvalidConfiguration, QuaysideError
from quayside.operators import compaction, replication, rerouting, retention, statistics
from quayside.operators.archiving import archive_partitions
from quayside.operators.backfill import Backfill
from quayside.operators.erasure import Erasure
from quayside.operators.history import merge_snapshot
from quayside.operators.profiling import profile_columns
from quayside.operators.upsert import upsert
from quayside.plans.file_spans import split_by_day
from quayside.queries import get_all_queries
from quayside.session import create_job_session, create_local_session
from quayside.sources.addresses import TableAddress, load_frame, store_frame
from quayside.streaming.config import AttributeReceiver, Topics
from quayside.streaming.landing import land_records
from quayside.streaming.logs import MessageLog
from quayside.streaming.receiving import ConsumerGroups

_MEGABYTE = 1024 * 1024


def describe(spark: SparkSession, table: str) -> None:
    """Print a table's columns, formats, levels and declared partitions as JSON."""
    info = _open_whole_table(spark, table).info()
    print(json.dumps(info._asdict(), default=str, indent=2, ensure_ascii=False))


def measure(spark: SparkSession, address: str) -> None:
    """Print the rows and the stored bytes of a table or of some of its partitions."""
    at = _parse_table_address(address)
    scope = at.table(spark), at.pri_parts or (), at.sub_parts or ()
    sizes = {
        "n_rows": statistics.row_count(*scope),
        "n_bytes": statistics.table_size(*scope),
    }
    print(json.dumps(sizes))


def copy(spark: SparkSession, source: str, target: str, append: bool) -> None:
    """Save the rows at one address to another, routing them if that is a partitioned table."""
    store_frame(_load_rows(spark, source), target, overwrite=not append)


def roll_over(
    spark: SparkSession, source: str, table: str, day: date, keep_days: int
) -> None:
    """Load one day into its own partition, and drop the partitions past their retention.

    ``{day}`` in the source stands for the day, so that a night reads only its own delivery.
    """
    source = source.replace("{day}", day.isoformat())
    target = _open_whole_table(spark, table)
    rows = _load_rows(spark, source)
    if TableAddress.of(source) is None:
        rows = split_by_day(rows, target.field(PRIMARY).name, [day])[day]
    for name in retention.roll_over(target, rows, day, keep_days):
        print(f"dropped {name}")


def merge(
    spark: SparkSession, source: str, table: str, key: list[str], rank: list[str]
) -> None:
    """Merge new and corrected rows into a table that holds one row per key."""
    upsert(_load_rows(spark, source), _open_whole_table(spark, table), key, rank)


def compact(spark: SparkSession, table: str, file_mb: int) -> None:
    """Rewrite the partitions that have more files than their size warrants."""
    rewritten = compaction.compact(_open_whole_table(spark, table), file_mb * _MEGABYTE)
    print(f"rewrote {rewritten} partitions")


def reroute(spark: SparkSession, table: str) -> None:
    """Move stored rows to the partitions that their values select today."""
    rerouting.reroute(_open_whole_table(spark, table))


def backfill(spark: SparkSession, source: str, target: str) -> None:
    """Copy a table partition by partition; run it again to go on after a crash."""
    Backfill(_open_whole_table(spark, source), _open_whole_table(spark, target)).run()


def sync(spark: SparkSession, source: str, target: str) -> None:
    """Bring a copy of a table up to date, writing only the partitions that differ."""
    found = replication.sync_replica(
        _open_whole_table(spark, source), _open_whole_table(spark, target)
    )
    print(json.dumps(dict(found.groupBy("state").count().collect()), sort_keys=True))


def retire(spark: SparkSession, source: str, target: str, before: date) -> None:
    """Move the day partitions before a day to an archive table, and print the bytes freed."""
    freed = archive_partitions(
        _open_whole_table(spark, source), _open_whole_table(spark, target), before
    )
    print(f"freed {freed} bytes")


def fold(spark: SparkSession, source: str, snapshot: str, target: str) -> None:
    """Bring a history table up to date with one snapshot partition of a table."""
    merge_snapshot(
        _open_whole_table(spark, target), _open_whole_table(spark, source), snapshot
    )


def erase(spark: SparkSession, keys: str, table: str, key: str) -> None:
    """Erase the rows whose key column has one of the values listed at an address."""
    erasure = Erasure(load_frame(spark, keys).select(key))
    print(
        f"rewrote {erasure.apply(_open_whole_table(spark, table), F.col(key))} folders"
    )


def profile(spark: SparkSession, table: str, target: str) -> None:
    """Save the null counts, distinct counts and ranges of a table's columns, per partition."""
    store_frame(profile_columns(_open_whole_table(spark, table)), target)


def archive(
    spark: SparkSession,
    log: str,
    table: str,
    progress: str,
    group: str,
    topics: list[str] | None,
) -> None:
    """Append the messages that a group hasn't seen yet to a record table, by day and topic."""
    receiver = AttributeReceiver(group, topics or Topics.ALL, from_max=False)
    messages = ConsumerGroups(MessageLog(spark, log), progress).byte_stream(receiver)
    land_records(messages, _open_whole_table(spark, table)).run_available()


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run one of the complete queries over a folder of Parquet tables."""
    result = get_all_queries()[name](spark, data_dir)
    if output is None:
        result.show()
    else:
        store_frame(result, output)


def _parse_table_address(address: str) -> TableAddress:
    if (at := TableAddress.of(address)) is None:
        raise InvalidConfiguration(f"{address!r} doesn't name a table as db.table")
    return at


def _open_whole_table(spark: SparkSession, address: str) -> Table:
    if not (at := _parse_table_address(address)).is_whole_table:
        raise InvalidConfiguration(
            f"{address!r} names partitions, but a whole table is needed"
        )
    return at.table(spark)


def _load_rows(spark: SparkSession, address: str) -> DataFrame:
    return load_frame(spark, address, with_names=True)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quayside", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        summary = _get_help_summary(job)
        own = commands.add_parser(name, help=summary, description=summary)
        own.set_defaults(job=job)
        for positional in positionals:
            own.add_argument(positional)
        return own

    command(describe, "table")
    command(measure, "address")
    command(reroute, "table")
    command(backfill, "source", "target")
    command(sync, "source", "target")
    command(fold, "source", "snapshot", "target")
    command(profile, "table", "target")

    option = command(retire, "source", "target").add_argument
    option(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day that stays",
    )

    option = command(erase, "keys", "table").add_argument
    option("--key", required=True, help="the column, in both, that holds the key")

    option = command(copy, "source", "target").add_argument
    option(
        "--append",
        action="store_true",
        help="add to the target instead of replacing it",
    )

    option = command(roll_over, "source", "table").add_argument
    option(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the day to load, as 2025-03-01",
    )
    option(
        "--keep-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="days to keep, this included",
    )

    option = command(merge, "source", "table").add_argument
    option("--key", nargs="+", required=True, help="the columns that identify a row")
    option(
        "--rank", nargs="+", required=True, help="the columns whose greatest values win"
    )

    option = command(compact, "table").add_argument
    usual_mb = compaction.TARGET_FILE_BYTES // _MEGABYTE
    option("--file-mb", type=int, default=usual_mb, help="the size of a full file")

    option = command(archive, "log", "table").add_argument
    option(
        "--progress",
        required=True,
        help="the shared folder where groups keep their progress",
    )
    option("--group", default="archiver", help="the consumer group")
    option("--topics", nargs="+", help="the topics to archive; by default all")

    names = command(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in get_all_queries().items():
        option = names.add_parser(name, help=_get_help_summary(function)).add_argument
        option("data_dir", help="the folder with the input tables")
        option(
            "--output",
            help="the address to save the result to, instead of showing its start",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Returns the exit status, which is 1 if the library refused the job."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    is_local = options.pop("local")
    settings = dict(options.pop("conf"))
    if spark is None:
        spark = (
            create_local_session(settings=settings)
            if is_local
            else create_job_session(settings)
        )
    try:
        job(spark, **options)
    except QuaysideError as refusal:
        print(f"{type(refusal).__name__}: {refusal}", file=sys.stderr)
        return 1
    return 0
