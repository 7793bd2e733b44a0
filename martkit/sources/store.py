"""Where jobs write their tables, and a versioned model store for merges.

Output tables go under the session's shared folder (``spark.checkpoint.dir``),
which a cluster points at shared storage.  When the session names none, the
folder is set once, below the SQL warehouse directory; on a cluster that directory
must then be on shared storage too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set if missing)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        # Sessions without a local context (Spark Connect) keep the fallback.
        return fallback
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    on_one_machine = context.master.split("[")[0] == "local"
    if not on_one_machine and fallback.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    context.setCheckpointDir(fallback)
    return fallback


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output table; never reused."""
    return f"{shared_dir(spark)}/martkit/{name}/{uuid.uuid4().hex}"


# Folders that a task can have open at a time.
OPEN_FOLDERS = 16


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def open_folders(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks write to several folders side by side; otherwise each sorts all of its rows by folder first."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FOLDERS)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a parquet table and return it read back with the same schema.

    Reading the written table back cuts the lineage, so a lost executor
    recomputes from the table instead of from the raw inputs.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_folders(spark):
        writer.parquet(path)
    return read_written(spark, path, df.schema)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    back = spark.read.schema(schema).parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system; the catalog looks for other paths below the warehouse."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(folder).toString()


def buckets_used(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark heed the buckets of tables that are united; otherwise it shuffles their rows."""
    return session_setting(spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a parquet table in ``buckets`` by ``key`` and return it read back.

    Stored buckets meet other rows in as many partitions by ``key`` without being shuffled.
    Only the catalog knows of buckets, so the table has a name there while it is written or opened.
    """
    spark, name = df.sparkSession, f"martkit_{uuid.uuid4().hex}"
    with open_folders(spark), buckets_used(spark):
        df.write.format("parquet").bucketBy(buckets, key).option("path", full_path(spark, path)).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    return read_written(spark, path, df.schema)


def read_buckets(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """A table of ``write_buckets``, for use in another one."""
    name, place = f"martkit_{uuid.uuid4().hex}", full_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def save_table(df: DataFrame, spark: SparkSession, name: str, output_dir: str | None,
               partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Write a job's result to ``output_dir`` (or a fresh shared folder) and return it."""
    path = output_dir or new_table_dir(spark, name)
    return write_table(df, path, partition_by)


COMMIT_SCHEMA = StructType(
    [
        StructField("seq", IntegerType(), False),
        StructField("day", IntegerType(), True),
        StructField("batch_id", LongType(), True),
        StructField("model_path", StringType(), True),
        StructField("extras_path", StringType(), True),
        StructField("base_batch", LongType(), True),
        StructField("buckets", IntegerType(), True),
    ]
)


class ModelStore:
    """A stored model kept as immutable versions plus an append-only commit log.

    Each commit writes new files to fresh folders and then appends one commit
    row naming them, so a version exists only once its row is written: a run
    stopped half way leaves the previous version current, and a model is never
    overwritten while it is being read.  The row also records the last merged
    extract day and stream batch, which is how a restarted job resumes.

    Besides full versions, a commit may only append a batch of changes
    (``append_changes``); the model is then the base version plus the changes
    of later batches, reduced on read, until the next full version compacts
    them.  That keeps a stream's per-batch work proportional to the batch.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.written: set[str] = set()

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/_changes"

    def last_commit(self) -> dict | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None
        rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def read(self, commit: dict | None = None, part: str = "model",
             schema: StructType | None = None) -> DataFrame | None:
        """The base model (or a side table such as marks) of a commit, default the last."""
        commit = commit if commit is not None else self.last_commit()
        if commit is None:
            return None
        root = commit["model_path"] if part == "model" else commit["extras_path"]
        if root is None:
            return None
        return read_written(self.spark, f"{root}/{part}", schema or self.schema)

    def pending_changes(self, commit: dict | None) -> DataFrame | None:
        """Changes appended after the commit's base version, up to the commit's batch."""
        if commit is None or commit["batch_id"] is None:
            return None
        base = commit["base_batch"] if commit["base_batch"] is not None else -1
        if base >= commit["batch_id"]:
            return None
        schema = StructType(self.schema.fields + [StructField("batch", LongType(), True)])
        try:
            changes = self.spark.read.schema(schema).parquet(self.changes_path)
        except AnalysisException:
            return None
        return changes.where((F.col("batch") > base) & (F.col("batch") <= commit["batch_id"])).drop("batch")

    def model(self, reduce, commit: dict | None = None) -> DataFrame | None:
        """The current model: base version plus pending changes, reduced with ``reduce``."""
        commit = commit if commit is not None else self.last_commit()
        base, pending = self.read(commit), self.pending_changes(commit)
        if pending is None:
            return base
        return reduce(pending if base is None else base.unionByName(pending))

    def commit(self, model: DataFrame | None, day: int | None, batch_id: int | None = None,
               previous: dict | None = None, extras: dict[str, DataFrame] | None = None) -> dict:
        """Write ``model`` (and side tables) as a new version, then record it in the commit log."""
        path = self.new_version()
        if model is not None:
            model.select(*[f.name for f in self.schema.fields]).write.parquet(f"{path}/model")
        for name, df in (extras or {}).items():
            df.write.parquet(f"{path}/{name}")
        prev = previous or {}
        return self.record(
            previous, day=day, batch_id=batch_id,
            model_path=path if model is not None else prev.get("model_path"),
            extras_path=path if extras else prev.get("extras_path"),
            base_batch=batch_id if model is not None else prev.get("base_batch"),
        )

    def new_version(self, kind: str = "v") -> str:
        """A fresh folder for a version, which becomes current once ``record`` names it."""
        path = f"{self.root}/{kind}-{uuid.uuid4().hex}"
        self.written.add(path)
        return path

    def record(self, previous: dict | None, **commit: int | str | None) -> dict:
        """Append the row that makes a written version current."""
        row = {"seq": previous["seq"] + 1 if previous else 1} | commit
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path
        )
        return row

    def remove_replaced(self, replaced: dict | None, current: dict) -> None:
        """Remove the folders of a replaced version that this store object wrote and that hold nothing current.

        Versions of earlier runs stay, as another reader may still depend on them.
        """
        paths = lambda commit: {commit["model_path"], commit["extras_path"]} if commit else set()
        for path in (paths(replaced) - paths(current)) & self.written:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
            self.written.remove(path)

    def append_changes(self, changes: DataFrame, batch_id: int, previous: dict | None,
                       extras: dict[str, DataFrame] | None = None, day: int | None = None) -> dict:
        """Store one batch of changes (a replay overwrites its own folder), then commit."""
        changes.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.changes_path}/batch={batch_id}"
        )
        return self.commit(None, day, batch_id, previous, extras)
