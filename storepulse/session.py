"""Spark sessions, and the shared folder in which jobs keep intermediate results."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storepulse import jvm

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Results never depend on these settings; they only make jobs quieter and faster.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and setting, how many running blocks rely on a value that unless_set() has given it.
_default_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()

# Within a scratch_scope(), the function that stages a table until the scope ends.
_scope: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "scope", default=None
)


def build_session(
    app_name: str = "storepulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``master`` is left to spark-submit if omitted."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a setting ``value`` for the length of a block, unless the session has its own."""
    with _defaults_lock:
        is_ours = (spark, key) in _default_conf_ref_counts or spark.conf.get(
            key, None
        ) is None
        if is_ours:
            _default_conf_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _defaults_lock:
            if is_ours:
                _default_conf_ref_counts[spark, key] -= 1
                if not _default_conf_ref_counts[spark, key]:
                    del _default_conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def runs_in_one_process(spark: SparkSession) -> bool:
    """Whether all tasks run in this JVM, so that they see its disk and its memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="storepulse-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the shared folder."""
    return f"{get_shared_dir(spark)}/storepulse/{purpose}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to the new folder ``path``, so that a filter on time can skip files.

    Spark's default encoding of timestamps has no statistics to skip by.
    """
    encoding = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    with unless_set(rows.sparkSession, *encoding):
        rows.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, into a table in the shared folder, and return that table.

    It cuts the lineage and outlives any executor, like a checkpoint. Unlike a checkpoint it is
    columnar, and the planner knows its true size when it chooses a join. It lasts until the end of
    the enclosing :func:`scratch_scope`, or without one until the shared folder is expired.
    """
    if stage := _scope.get():
        return stage(rows)
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """:func:`written` for the length of a block. The folder made for the table is then removed."""
    own_folder = new_scratch_path(rows.sparkSession, "staged")
    try:
        yield _materialize_to_parquet(rows, own_folder)
    finally:
        file_system, made = jvm.hadoop_path(rows.sparkSession, own_folder)
        file_system.delete(made, True)


@contextmanager
def staging() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that makes any number of :func:`staged` tables, which all end with the block."""
    with ExitStack() as tables:
        yield lambda rows: tables.enter_context(staged(rows))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove, when the block ends, the tables that were :func:`written` within it.

    Wrap a job in it that writes its result. A result that has not been written is then unreadable.
    """
    with staging() as stage:
        outer = _scope.set(stage)
        try:
            yield
        finally:
            _scope.reset(outer)


def keeps_only_its_result[**P](
    compute: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate an operator whose intermediate tables outweigh its result, to write that instead."""

    @wraps(compute)
    def tidy(*arguments: P.args, **options: P.kwargs) -> DataFrame:
        outside = copy_context()
        with scratch_scope():
            return outside.run(
                written, compute(*arguments, **options), compute.__name__
            )

    return tidy


def run_concurrently[T](
    spark: SparkSession, *steps: Callable[[], T], at_once: int = 4
) -> list[T]:
    """Run independent steps side by side, so that small jobs do not wait for large ones.

    A step that fails does not stop the others. Its error is raised when all have ended.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        inheriting = map(inheritable_thread_target(spark), steps)
        running = [pool.submit(copy_context().run, step) for step in inheriting]
        return [step.result() for step in running]


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    # Nothing reads the shuffles behind a table again, so they need not wait for garbage collection.
    with unless_set(rows.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
