"""Distribute this package to the Python workers of a cluster where it is not installed."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from brokerlake.sources.folders import Folder
from brokerlake.sources.scratch import create_temp_dir

_PACKAGE_DIR = Path(__file__).parents[1]


@cache
def ship_package(spark: SparkSession) -> None:
    """Make the package importable in every task of the session, including on executors added later.

    Does nothing when the package runs from an archive, because `spark-submit` has already distributed it.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    temp_dir = create_temp_dir(spark, _PACKAGE_DIR.name)
    zip_name = f"{temp_dir.rpartition('/')[2]}.zip"
    Folder(spark, temp_dir).create(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{temp_dir}/{zip_name}")
