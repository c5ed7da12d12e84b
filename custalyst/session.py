"""Session and output-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution sizes shuffle
# partitions and splits skewed join partitions at run time; the session time
# zone is pinned so that dates of UTC timestamps do not depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streams that remember many keys keep them on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files of this application once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "custalyst",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their reports and tables below it and cut long lineages with
    ``checkpoint()``.  When the setting is missing, a local session (tests,
    a laptop) gets a fresh folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="custalyst-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, source: str | None = None) -> str:
    """Folder for a job's written output: ``out_dir`` or one under the shared folder.

    The default folder is keyed by the job and by its input folder
    (``source``), so merge-maintained tables of different inputs never mix.
    """
    if out_dir:
        return out_dir.rstrip("/")
    folder = f"{shared_dir(spark)}/custalyst/{job}"
    if source:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
        digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]
        folder = f"{folder}/input-{digest}"
    return folder
