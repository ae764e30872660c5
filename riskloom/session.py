"""Session helpers and the shared work folder.

Jobs write intermediate and final tables below the folder that the cluster
names in ``spark.checkpoint.dir``. The folder is read from the session; only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "riskloom", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings that suit these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions. Times are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, state and checkpoints.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system path.
    A local session without it gets a new temporary folder, which is then set
    as its checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder (HDFS, object store) for job outputs"
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set(CHECKPOINT_KEY, folder)
    except Exception:
        # Some versions refuse to change core settings at run time; the
        # context's checkpoint folder set above is then what later calls find.
        pass
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
