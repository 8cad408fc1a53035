"""Session helpers: building a session for local runs and finding the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Spark's default Arrow batch length; page HTML is large, so the passes use shorter batches.
_DEFAULT_ARROW_BATCH = "10000"
PAGE_ARROW_BATCH = "256"


def build_session(master: str = "local[*]", app: str = "shelfline", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session for local runs and tests: UTC, AQE on, no UI, short Arrow batches."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", PAGE_ARROW_BATCH)
        .config("spark.driver.memory", "16g")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.shelfline.spreadPartitions", spark.sparkContext.defaultParallelism)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    When the checkpoint folder is on shared cluster storage the package is
    expected to be installed on the executors already. For local folders the
    package is zipped into the checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shelfline_shipped", False):
        return
    sc._shelfline_shipped = True
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = os.path.join(local_path(root), f"package-{uuid.uuid4().hex[:12]}")
    os.makedirs(out_dir, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(out_dir, "shelfline"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on, applied only where the session left Spark's default."""
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", _DEFAULT_ARROW_BATCH) == _DEFAULT_ARROW_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", PAGE_ARROW_BATCH)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is used as is. Only when
    it is unset (local runs and tests) is a fresh local folder created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shelfline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's intermediate tables."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a file: scheme so local paths can be used by Python file APIs."""
    return path[len("file:"):] if path.startswith("file:") else path
