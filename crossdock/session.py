"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark needs these two settings to support Windows-31J and to replace malformed characters
# instead of failing the task.
CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# The JVM never JIT-compiles a method above this size, and casting a wide row generates one. With
# the limit set, Spark splits such a stage into small methods, making loads about a third faster.
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = "8000"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs, batches and passes repeat their plans, but the codegen cache defaults to 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job has its own application, so its sessions can share a class loader and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "crossdock",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the library's default settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings that jobs need. Every job calls this and makes no other session changes."""
    for key, value in CHARSET_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, COMPILED_METHOD_BYTES)


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Return a copy of the session with config overrides, leaving the original unchanged."""
    session = spark.newSession()
    settings = {
        **dict(spark.conf.getAll.items() - session.conf.getAll.items()),
        **overrides,
    }
    for key, value in settings.items():
        # Spark core settings can't be set per session. Hadoop settings can, but aren't registered.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small one doesn't leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising the first error.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
