"""Session helpers: where shared intermediate data and stored tables go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Scratch folder per local application that names no shared folder.
_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach.
    Only a local-mode session without the setting gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    path = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
            or _SCRATCH.get(sc.applicationId))
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = _SCRATCH[sc.applicationId] = tempfile.mkdtemp(prefix="gazetteer-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    ship_package(spark)
    return path.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's stored tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Operators that run Python on executors (Arrow batch functions, the dBASE
    reader) need it there; the zip is built on the Spark driver and distributed by
    Spark like ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="gazetteer-py-"), "gazetteer.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
