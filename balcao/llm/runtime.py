"""Runtime helpers for the corpus operators: shipping code to workers and materializing intermediate tables."""

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from balcao.storage.files import Folder
from balcao.storage.scratch import materialise, scratch_folder

# Tables up to this size are broadcast to avoid shuffling the documents.
BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _SHIP_LOCK:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, scratch_folder(spark))
        folder.create_bytes("balcao.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/balcao.zip")
        _shipped_app_ids.add(app_id)


def stored(df: DataFrame, conf_overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back, cleaning up its shuffle files immediately.

    ``conf_overrides`` apply to the session for the duration of the call.
    """
    conf, conf_overrides = df.sparkSession.conf, {
        _SHUFFLE_CLEANUP_CONF: "true",
        **(conf_overrides or {}),
    }
    original_conf = {name: conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            conf.set(name, value)
        return materialise(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_for_join(df: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Materialize ``df`` for a join with documents, adding a broadcast hint if it fits in ``BROADCAST_BYTES``.

    ``row_bytes_expr`` is a SQL expression for the in-memory size of one row.
    """
    materialized_df = stored(df)
    total_bytes = materialized_df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )
