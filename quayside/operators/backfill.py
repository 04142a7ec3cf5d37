"""Backfill a large table partition by partition, with checkpoints to resume after a failure."""

from __future__ import annotations

from functools import partial

from quayside.catalog.partitions import PRIMARY
from quayside.catalog.table import Table
from quayside.errors import CopyMismatch
from quayside.naming import digest
from quayside.operators.statistics import row_count, row_counts
from quayside.parallel import MAX_CONCURRENT_JOBS, run_concurrently
from quayside.plans.bounded import collect_metadata
from quayside.sources.folders import scan, write_folders


class Backfill:
    """A resumable copy between two tables with the same columns and partition levels.

    A primary partition is complete once its source and target row counts match. Progress is
    checkpointed in the target's table properties, so any later process can resume the backfill.
    """

    def __init__(self, source: Table, target: Table):
        target.require_layout(source.description)
        self.source = source
        self.target = target
        self._notes = f"backfill.{digest(str(source))}."

    def finished(self) -> dict[str, int]:
        """Map each completed primary partition to the number of the run that completed it."""
        return dict(self.target.properties.starting_with(self._notes))

    def pending(self) -> list[str]:
        """Return the primary partitions still to be copied, in submission order."""
        names = {partition.name for partition in self.source.partitions(PRIMARY)}
        return sorted(names - self.finished().keys())

    def run(
        self, *, stop_after: int | None = None, parallelism: int = MAX_CONCURRENT_JOBS
    ) -> None:
        """Copy pending partitions, at most ``stop_after`` if set, overwriting partial copies."""
        names = self.pending()[:stop_after]
        if not names:
            return
        self.target.declare_like(self.source)
        run_number = max(self.finished().values(), default=0) + 1
        counts_df = row_counts(
            self.source, names, by=self.source.description.name_columns[:1]
        )
        source_counts = dict(
            collect_metadata(counts_df, f"partitions of {self.source}")
        )
        jobs = (
            partial(self._copy, name, source_counts.get(name, 0), run_number)
            for name in names
        )
        run_concurrently(self.source.spark, jobs, parallelism)

    def _copy(self, name: str, n_expected: int, run_number: int) -> None:
        # Rows keep their source partition folders, so the copy needs no shuffle.
        write_folders(
            scan(self.source, [name]),
            self.target,
            replacing=self.target.folders([name]),
        )
        n_copied = row_count(self.target, [name])
        if n_copied != n_expected:
            raise CopyMismatch(
                f"partition {name!r} has {n_expected} rows, but its copy {n_copied}"
            )
        self.target.properties.put({self._notes + digest(name): (name, run_number)})
