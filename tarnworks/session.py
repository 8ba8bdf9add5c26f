"""Create a Spark session and make this package importable on its executors."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tarnworks.sources import filesystem
from tarnworks.workspace import new_scratch_path

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    app_name: str = "tarnworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results don't depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application. Called by operators that run Python on executors."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package isn't a directory, it was imported from an archive that ``--py-files`` already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex[:8]}.zip"
        filesystem.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
