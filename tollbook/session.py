"""SparkSession setup for the CLI, and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI disabled. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tollbook").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small tables do not leave the cluster idle.

    On the first failure, actions that have not started are cancelled and the error is raised.
    """
    futures = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for item in items:
            thread_target = inheritable_thread_target(spark)(action)
            futures[item] = pool.submit(copy_context().run, thread_target, item)
        done, pending = wait(futures.values(), return_when=FIRST_EXCEPTION)
        for future in pending:
            future.cancel()
        for future in done:
            future.result()
    return {item: future.result() for item, future in futures.items()}


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return list(run_concurrently(spark, call, steps).values())
