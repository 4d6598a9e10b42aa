"""Make this package importable in the executors' Python workers."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from meterhouse.sources import storage

_PACKAGE_DIR = Path(__file__).parents[1]


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per session.

    Does nothing if the package was imported from an archive, since it was submitted with the job.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{storage.scratch_path(spark, 'package')}.zip"
    storage.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.hadoop_path(spark, path)[1].toUri().toString())
