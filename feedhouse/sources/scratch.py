"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from feedhouse.sources.files import ManagedFolder, StoragePath

# Writer options for large intermediate tables. Parquet v2 delta-encodes increasing numbers and similar strings.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_folder_by_df: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a temporary folder accessible to all executors. It is removed when the application exits."""
    folder = ManagedFolder(StoragePath(spark, _get_checkpoint_dir(spark)), "feedhouse")
    folder.remove_on_exit()
    return folder


def materialize(
    df: DataFrame,
    replacing: DataFrame | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, this supports column pruning and gives Spark the on-disk size for choosing between broadcast
    and shuffle joins. In a loop, pass the previous result as `replacing`: if this function materialized it, its
    files are deleted once the new write completes, and it must not be read again.
    `options` are passed to the Parquet writer.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.options(**options or {}).parquet(str(folder / "table"))
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        str(folder / "table")
    )
    _folder_by_df[materialized_df] = folder
    if replacing in _folder_by_df:
        _folder_by_df.pop(replacing).remove()
    return materialized_df


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without that setting."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
