"""Spark session setup, shared temporary storage, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder import HadoopDirectory

DEFAULT_SPARK_CONF = {
    # Lookup joins rely on adaptive execution to split skewed keys and broadcast small tables.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An amount that overflows must fail the load, not wrap around or turn into a null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A batch has several hundred codegen stages, which the next batch can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing comes from `settings` and the cluster defaults."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"


def temporary_shared_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary path in the shared directory, deleted on exit."""
    return HadoopDirectory(spark, get_shared_dir(spark)).scratch()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, computing them once and truncating lineage.

    The files go to the shared directory by default and survive executor loss. Unlike a checkpoint,
    they also give the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = resolve_output_dir(spark, path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `func` on all items concurrently, so that small tables don't leave the cluster idle.

    Waits for all calls to finish, then raises the first failure, if any.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_dependency_order[Item](
    spark: SparkSession,
    func: Callable[[Item], None],
    dependencies: Mapping[Item, Iterable[Item]],
) -> None:
    """Run `func` on each item as soon as its dependencies have completed.

    After a failure no new items start, and the error is raised once the running ones finish.
    """
    sorter = TopologicalSorter(dependencies)
    future_to_item = {}
    sorter.prepare()
    with ThreadPoolExecutor(len(dependencies) or 1) as pool:
        while sorter.is_active():
            for item in sorter.get_ready():
                future_to_item[
                    pool.submit(inheritable_thread_target(spark)(func), item)
                ] = item
            for future in wait(future_to_item, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(future_to_item.pop(future))
