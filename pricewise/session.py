"""Session settings the jobs rely on, and the shared folder for durable output."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes (so a side is only
# broadcast once it is measured to be small), splits skewed join partitions
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Durable job output (result folders, stream checkpoints, lineage cuts)
    goes below it.  On a cluster the setting must name storage that every
    executor and the driver can reach, so it is required.  Only a
    single-machine ``local`` session without the setting gets a fresh
    scratch folder, which is then recorded on the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    path = tempfile.mkdtemp(prefix="pricewise-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def job_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for one job's output under the shared folder.

    With ``source`` (the input folder) the folder is keyed by a digest of
    it, so runs over different inputs never share an output folder while
    reruns over the same input land in the same place.
    """
    if source is not None:
        place = source if "://" in source else os.path.abspath(source)
        parts = (*parts, "src-" + hashlib.sha1(place.encode()).hexdigest()[:12])
    return os.path.join(shared_dir(spark), "pricewise", *parts)


def cut_lineage(df):
    """Materialise ``df`` in the shared folder and return it with a short lineage.

    Used where a result is reused by several later steps (or counted before
    the main plan runs), so that lost executors recompute from the saved
    copy instead of from the raw tables.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)
