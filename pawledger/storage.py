"""Shared scratch space and file system operations that Spark's readers and writers do not provide.

Paths go through the Hadoop FileSystem API, so HDFS and object stores work like a local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger.session import run_concurrently, is_local_master

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OWNER_MARKER = "_pawledger"
SUPERSEDED_FOLDER = "_superseded"

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# With only one bucket per core, a few large groups often hash to the same bucket while other cores sit idle.
BUCKETS_PER_CORE = 4

# Maps each shared checkpoint directory to the subfolder that holds this process's scratch data.
_run_folders: dict[str, str] = {}

# Checkpoint paths created by this process. Spark chooses them, so they are outside the run folders above.
_checkpoints: list[str] = []


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the session's shared checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
    run_folder = _run_folders.setdefault(
        checkpoint_dir, f"{checkpoint_dir}/pawledger-{uuid.uuid4().hex}"
    )
    return f"{run_folder}/{purpose}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch data and checkpoints created by this process. DataFrames that read them become unusable."""
    while _run_folders or _checkpoints:
        file_system, path = _resolve_hadoop_path(
            spark, _checkpoints.pop() if _checkpoints else _run_folders.popitem()[1]
        )
        file_system.delete(path, True)


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Write an ownership marker to a new or empty output folder, and raise if a non-empty folder has no marker.

    Jobs that replace tables on a rerun call this first, so a mistyped path cannot overwrite unrelated data.
    """
    names = [path.rpartition("/")[2] for path in find(spark, f"{folder}/*")]
    if not names:
        leave_marker(spark, f"{folder}/{OWNER_MARKER}")
    elif OWNER_MARKER not in names:
        raise FileExistsError(
            f"{folder} holds files that pawledger did not write; choose another folder."
        )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """Run ``materialize`` on several DataFrames concurrently, using each keyword as the ``purpose``."""
    spark = next(iter(frames.values())).sparkSession
    return run_concurrently(
        spark, lambda purpose: materialize(frames[purpose], purpose), frames
    )


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], purpose: str
) -> DataFrame:
    """Materialize rows that are already partitioned by ``keys``, exposing that partitioning to the planner.

    They are written as a bucketed table, so windows, aggregations and joins on ``keys`` need no shuffle.
    """
    spark = rows.sparkSession
    table_name = f"pawledger_{uuid.uuid4().hex}"
    num_partitions = rows._jdf.queryExecution().toRdd().getNumPartitions()
    active_cores = min(num_partitions, spark.sparkContext.defaultParallelism)
    num_buckets = (
        min(max(num_partitions, BUCKETS_PER_CORE * active_cores), MAX_BUCKETS)
        if num_partitions > 1
        else 1
    )
    path = qualify_path(spark, new_scratch_path(spark, purpose))
    rows.write.bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        # The DataFrame has already resolved its files and bucket spec, and dropping an external table keeps the files.
        spark.sql(f"DROP TABLE {table_name}")


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and have Spark delete the upstream shuffle files immediately.

    Spark otherwise keeps them until its next garbage collection, so consecutive large shuffles accumulate on disk.
    """
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting is read when a DataFrame is created, not when it is executed.
        checkpointed_df = rows.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    _checkpoints.append(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's file-based size estimate for ``rows`` is within the broadcast threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(rows.sparkSession)
    )


def all_inputs_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether every input of ``rows`` is within the broadcast threshold, so key skew cannot overload a task."""
    leaf_plans = rows._jdf.queryExecution().analyzed().collectLeaves()
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return all(
        leaf_plans.apply(index).stats().sizeInBytes() <= threshold
        for index in range(leaf_plans.size())
    )


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet data from ``folders``, returning an empty DataFrame if none are given."""
    if not folders:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).filter(F.lit(False)).select(*null_columns)


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that pick up every file, even one copied in with an old modification time."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_input_folder(rows: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``rows`` is under ``folder``."""
    file_system, path = _resolve_hadoop_path(rows.sparkSession, folder)
    root = urlsplit(file_system.makeQualified(path).toUri().toString())
    input_uris = map(urlsplit, rows.inputFiles())
    return any(
        uri.netloc == root.netloc and uri.path.startswith(f"{root.path}/")
        for uri in input_uris
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def leave_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a marker file that records the state of its folder. Spark ignores file names that start with ``_``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file written by ``leave_marker``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def staging(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``root``. Anything left there is deleted on exit."""
    folder = f"{root}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def promote_staged_folder(
    spark: SparkSession, staged: str, target: str, root: str
) -> None:
    """Rename a staged folder to ``target``, archiving any existing target under ``<root>/_superseded``."""
    if exists(spark, target):
        supersede_folder(spark, target, root)
    _rename(spark, staged, target)


def supersede_folder(spark: SparkSession, folder: str, root: str) -> None:
    """Archive a folder under ``<root>/_superseded``, where readers no longer see it."""
    _rename(
        spark,
        folder,
        f"{root}/{SUPERSEDED_FOLDER}/{folder.rpartition('/')[2]}-{uuid.uuid4().hex}",
    )


def replace_parquet(rows: DataFrame, target: str, root: str) -> DataFrame:
    """Write ``rows`` to a staging folder, promote it to ``target``, and return the table as written."""
    spark = rows.sparkSession
    with staging(spark, root) as staging_dir:
        rows.write.parquet(staging_dir)
        promote_staged_folder(spark, staging_dir, target, root)
    return spark.read.schema(rows.schema).parquet(target)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_master(spark_context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="pawledger-"))
    return spark_context.getCheckpointDir()
