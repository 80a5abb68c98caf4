"""Session helpers: reading tables, the shared checkpoint folder, size-checked broadcasts.

Every iterative job in this package cuts its lineage with reliable checkpoints, so it
needs a checkpoint folder that all executors share.  The folder comes from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); this module never
invents one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sides joined with a broadcast must stay below this many rows unless the caller says
# otherwise; beyond it the join is left to a shuffle (with AQE skew handling).
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def build_session(app_name: str = "rankfit", master: str | None = None) -> SparkSession:
    """A session with the settings these jobs assume: AQE on, skew joins split, UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it is an error when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for a job's own output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/rankfit-work/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or locally
    checkpointed blocks.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a table in the shared checkpoint folder and read again.

    For loops that join their state with itself.  A checkpoint keeps the size estimate of the plan
    that made it, a product over all joins so far, whose digits multiply from round to round until
    planning takes longer than the work.  A written table has its true size.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loop_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session for the round loop, so that the caller's settings stay as they are.

    It shares the caller's executors and cached tables.  The loop's physical plan is fixed by
    design (cached, pre-partitioned edges; a join without exchange; a partial then final
    aggregation), so adaptive re-planning would only add latency to each round.  The shuffle
    width is sized from the edge count.
    """
    loop = spark.newSession()
    loop.conf.set("spark.sql.adaptive.enabled", "false")
    loop.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return loop


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS):
    """Return ``(side, rows)``: ``df`` marked for broadcast only if it has at most
    ``max_rows`` rows, otherwise ``df`` unchanged so the planner shuffles it.

    Counting costs one job; callers use it for small dimension-like sides whose size is
    not bounded by construction.
    """
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that owns it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either there as a whole or not at all."""
    jvm = spark.sparkContext._jvm
    target, part = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.part")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(part, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(part, target):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    return spark.read.text(path, wholetext=True).first()[0]


def hadoop_list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; empty when ``path`` does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()] if fs.exists(hpath) else []
