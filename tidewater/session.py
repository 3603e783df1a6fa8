"""Session-level helpers: the shared work folder and per-run output locations.

Intermediate tables and streaming checkpoints go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so a lost executor or a
restarted job finds them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its UDFs and pandas functions.

    Clusters normally install the package on every executor or pass it with ``--py-files``; when
    neither was done and the shared folder is a mounted path, the package is zipped once per
    application into it and added to the context, which copies it to each executor. A shared folder
    on a remote file system (``hdfs://``, ``s3a://``...) means the package is deployed already.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{shared_root(spark)}/tidewater/package/{uuid.uuid4().hex}/tidewater.zip"
    if "://" in target and not target.startswith("file:"):
        return
    local = target[len("file:"):] if target.startswith("file:") else target
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("tidewater", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(local)
    _SHIPPED.add(app)
