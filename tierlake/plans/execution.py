"""Concurrent execution and benchmarking of Spark plans."""

import statistics
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results keyed by step name. Errors are raised after all steps have finished, but an
    interrupt does not wait for them.
    """
    pool = ThreadPoolExecutor(max_workers=max(1, len(steps)))
    futures = {
        name: pool.submit(inheritable_thread_target(spark)(step))
        for name, step in steps.items()
    }
    pool.shutdown()
    return {name: future.result() for name, future in futures.items()}


def timed(step: Callable[[], Result]) -> tuple[Result, float]:
    """Run a step and return its result and elapsed time in seconds."""
    start = time.perf_counter()
    result = step()
    return result, time.perf_counter() - start


def compare_timings(
    benchmarks: Mapping[Name, Callable[[], Result]], repeats: int = 1
) -> list[tuple[Name, Result, float]]:
    """Run each benchmark and return its name, last result and median runtime in seconds.

    The first benchmark runs once beforehand to warm up the cluster. Repeats are interleaved so that
    performance drift affects all benchmarks equally.
    """
    next(iter(benchmarks.values()))()
    runs = [
        {name: timed(func) for name, func in benchmarks.items()} for _ in range(repeats)
    ]
    return [
        (name, runs[-1][name][0], statistics.median(run[name][1] for run in runs))
        for name in benchmarks
    ]
