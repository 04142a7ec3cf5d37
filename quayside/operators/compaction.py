"""Compact the small files that frequent appends leave in a partition."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import functions as F

from quayside.catalog.table import Folder, Table
from quayside.operators.statistics import list_data_files
from quayside.parallel import run_concurrently
from quayside.plans.bounded import collect_metadata
from quayside.plans.placement import filter_by_folders
from quayside.sources.folders import (
    with_load_id,
    generate_load_id,
    require_folder_columns,
    scan_folders,
    write_folders,
)

TARGET_FILE_BYTES = 512 * 1024 * 1024
PARTITIONS_PER_BATCH = 32

_MARKER_KEY = "compaction"


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    parallelism: int = PARTITIONS_PER_BATCH,
) -> int:
    """Rewrite each fragmented partition in place into files of about ``target_file_bytes``.

    No shuffle is needed: each task coalesces adjacent files into one, so a large partition is
    spread across many tasks. Already compact partitions are skipped, so an interrupted run resumes
    where it stopped. Returns the number of partitions rewritten.
    """
    require_folder_columns(table)
    _finish_interrupted_run(table)
    compactable = _list_compactable_folders(table)
    target_counts = _get_target_file_counts(table, compactable, target_file_bytes)
    source_folders = defaultdict(list)
    for folder in compactable:
        source_folders[folder[: len(table.description.levels)]].append(folder)

    load_id = generate_load_id()
    if table.description.tracks_loads:
        table.properties.put(
            {_MARKER_KEY: (load_id, sorted({folder[-1] for folder in compactable}))}
        )

    def rewrite(partition: Folder) -> None:
        df = scan_folders(table, source_folders[partition]).coalesce(
            target_counts[partition]
        )
        write_folders(
            with_load_id(df, table, load_id), table, replacing=source_folders[partition]
        )

    run_concurrently(
        table.spark, (partial(rewrite, p) for p in target_counts), parallelism
    )
    table.properties.discard([_MARKER_KEY])
    return len(target_counts)


def _finish_interrupted_run(table: Table) -> None:
    """Drop the load folders that an interrupted run already rewrote into its compacted load."""
    for compacted_load_id, source_load_ids in table.properties.starting_with(
        _MARKER_KEY
    ):
        rewritten = {folder[:-1] for folder in table.folders(load=compacted_load_id)}
        replaced_load_ids = set(source_load_ids)
        table.drop_folders(
            f
            for f in table.folders()
            if f[:-1] in rewritten and f[-1] in replaced_load_ids
        )


def _list_compactable_folders(table: Table) -> list[Folder]:
    """List all folders except those of each stream's latest micro-batch, which may be replayed."""
    folders = table.folders()
    if not table.description.tracks_loads:
        return folders
    load_ids = sorted({folder[-1] for folder in folders})
    latest_batches = {
        load_id.partition(".")[0]: load_id for load_id in load_ids if "." in load_id
    }
    return [folder for folder in folders if folder[-1] not in latest_batches.values()]


def _get_target_file_counts(
    table: Table, folders: list[Folder], target_file_bytes: int
) -> dict[Folder, int]:
    """Map each fragmented partition to its target file count, largest partition first."""
    name_columns = table.description.name_columns
    sizes_df = (
        filter_by_folders(list_data_files(table), table, folders)
        .groupBy(*name_columns)
        .agg(F.count("*").alias("found"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn("wanted", F.ceil(F.col("n_bytes") / target_file_bytes))
    )
    fragmented = collect_metadata(
        sizes_df.filter("found > wanted"), f"partitions of {table}"
    )
    fragmented.sort(key=lambda partition: partition.n_bytes, reverse=True)
    return {
        tuple(row[column] for column in name_columns): row.wanted for row in fragmented
    }
