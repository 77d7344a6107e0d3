"""Session helpers: shared work folders and planning settings.

Jobs that write intermediate or report files put them under the shared
folder the cluster names in ``spark.checkpoint.dir``; each run takes a fresh,
uniquely named subfolder so that no run touches another's files.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

import pyarrow.fs as pafs

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder.

    Read from the session. Only a local session without one (a test or a
    laptop run) gets a fresh temporary folder, which is then registered as the
    session's checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tillmatch-")
    spark.conf.set(CHECKPOINT_SETTING, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{shared_dir(spark)}/tillmatch/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def _package_zip(package_dir: str) -> bytes:
    """The package's Python and SQL files in a zip, under its own name."""
    base = os.path.dirname(package_dir.rstrip("/"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, base))
    return buf.getvalue()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable in the Python workers that run Arrow batch
    functions (``mapInPandas``), as ``--py-files`` would: zipped once per
    application into the shared work folder and added to the context.
    Defaults to this library's own package."""
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    target = f"{fresh_dir(spark, 'python')}/{os.path.basename(package_dir)}.zip"
    if "://" in target and not target.startswith("file:"):
        fs, path = pafs.FileSystem.from_uri(target)
    else:
        fs, path = pafs.LocalFileSystem(), target.removeprefix("file:")
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(_package_zip(package_dir))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tillmatch/checkpoints")


def build_session(app_name: str = "tillmatch", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs are planned for: adaptive execution
    with skew-join splitting and partition coalescing, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
