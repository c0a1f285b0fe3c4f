"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

from balcao.storage.files import Folder

# Parquet codec for all writes. It compresses IDs and names much better than Spark's default.
COMPRESSION = "zstd"

_SETUP_LOCK = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        active_dir = sc.getCheckpointDir()
        root_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not root_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            root_dir = tempfile.mkdtemp(prefix="balcao-")
        if not active_dir:
            sc.setCheckpointDir(root_dir)
    return root_dir


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, truncating its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that lasts until the application exits."""
    return Folder(spark, checkpoint_root(spark)).new_temporary("balcao")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so join planning uses accurate size statistics.

    Spark estimates a join's output size as the product of its input sizes, and a checkpoint retains that estimate.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
