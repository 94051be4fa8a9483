"""Publish results as plain folders that downstream consumers can read in full to get only the current rows."""

from pyspark.sql import DataFrame

from reviewmill.scale.compression import HIGH_COMPRESSION_OPTIONS
from reviewmill.scale.folders import Folder


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", overwrite: bool = False
) -> DataFrame:
    """Replace the data published at ``path`` with ``rows`` and return them read back as a consumer would.

    Writing to a non-empty folder that this run did not create fails unless ``overwrite`` is set, so a
    mistyped path cannot destroy data.
    """
    folder = Folder(rows.sparkSession, path)
    folder.claim()
    if overwrite or folder.is_own():
        mode = "overwrite"
    else:
        mode = "errorifexists" if folder.names() else "append"
    rows.write.save(
        path,
        file_format,
        mode,
        **(HIGH_COMPRESSION_OPTIONS if file_format == "parquet" else {})
    )
    return rows.sparkSession.read.load(path, file_format, rows.schema)
