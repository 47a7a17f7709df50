"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is designed around: adaptive execution
# (runtime broadcast decisions from measured sizes, skew-join splitting,
# partition coalescing) and ANSI semantics, with try_* functions used
# wherever dirty input is expected.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "settlekit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage intermediate
    tables write below this folder, which on a cluster must be shared
    storage.  When the setting is absent and the session runs in local
    mode, a fresh private folder is created and recorded on the session;
    on a cluster an absent setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="settlekit-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the work folder for one run's output."""
    return os.path.join(work_dir(spark), purpose, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Jobs that run Python on executors (file decoders, Parquet checks, text
    search) pickle references to functions of this package, so workers must
    be able to import it.  On a cluster the package is installed on the
    executors (or passed with ``--py-files``).  A local session started from
    another working directory has no such install, so there a zip of the
    package is added with ``addPyFile``, once per application.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="settlekit-code-")
    archive = os.path.join(folder, "settlekit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                z.write(path, Path("settlekit") / path.relative_to(package))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
