"""Run independent Spark jobs concurrently so the cluster isn't idle between them."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched, chain

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
CALLS_PER_THREAD = 32


def run_concurrently[T](
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Submit the jobs to a thread pool in order and return their results.

    The first failure is raised after all jobs finish. Jobs inherit the caller's job group and
    scheduler pool, and can be cancelled with that group.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[K, T](
    spark: SparkSession, func: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Map each key to the result of an I/O-bound function, such as a remote file system call."""

    def process_batch(batch: Iterable[K]) -> list[tuple[K, T]]:
        return [(key, func(key)) for key in batch]

    if len(keys) <= CALLS_PER_THREAD:
        return dict(process_batch(keys))
    jobs = (partial(process_batch, batch) for batch in batched(keys, CALLS_PER_THREAD))
    return dict(chain.from_iterable(run_concurrently(spark, jobs)))
