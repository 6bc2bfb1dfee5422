"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session without
that setting gets a fresh folder of its own, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Settings every job here relies on: UTC timestamps, adaptive execution with
# skew splitting, and small Arrow batches because landed archives are large rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def local_session(app_name: str = "acervo", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs, Spark UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local,
    a new folder is made and registered as the checkpoint folder; on a cluster
    an unset value is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="acervo-work-"))
    return sc.getCheckpointDir().rstrip("/")  # with its scheme, also where the setting has none


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the work folder for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def compact(df: DataFrame) -> DataFrameWriter:
    """A writer for tables of texts that are kept: zstd takes about a quarter less room than the default."""
    return df.write.option("compression", "zstd")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new Parquet table in the work folder, and read back.

    Cuts lineage: a lost executor costs a re-read, not the steps that made the table.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small_batches(df: DataFrame, max_bytes: int = 1 << 20) -> DataFrame:
    """``df``, after lowering its session's limit on the bytes of one Arrow batch.

    Python workers hold a batch of texts several times over, so this bounds their memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(setting).rstrip("b")) <= max_bytes:
        conf.set(setting, str(max_bytes))
    return df


# Rows of a few numbers up to this count take some tens of MB in memory.
BROADCAST_ROWS = 500_000


def sent_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast after a count shows that it is small.

    A larger one is returned as it is, and a join with it shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
