"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package assumes: UTC session time, adaptive query
# execution with skew-join splitting, and Arrow for the Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def size_for_input(spark: SparkSession, input_bytes: int, target_partition_bytes: int = 256 << 20) -> int:
    """Size shuffles for an input of ``input_bytes``: about one shuffle partition per
    ``target_partition_bytes`` (at least the cluster's parallelism), scan splits of
    the same size, and adaptive coalescing toward it. At 100 TB this gives some
    400,000 partitions of 256 MiB, each fitting comfortably in an executor task;
    adaptive execution merges the small ones and splits skewed ones."""
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, -(-input_bytes // target_partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_partition_bytes))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    return partitions


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, because there the local disk is
    the shared storage; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Python steps (pandas and Arrow batch functions) run in worker processes that
    import this package. The package is zipped, copied into the shared work folder
    and added from there with ``addPyFile``, the programmatic form of ``--py-files``.
    """
    if spark.conf.get("spark.tidemark.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    build = tempfile.mkdtemp(prefix="tidemark-build-")
    local_zip = os.path.join(build, "tidemark.zip")
    with zipfile.ZipFile(local_zip, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    shared = f"{new_work_dir(spark, 'pyfiles')}/tidemark.zip"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(shared)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(local_zip), target)
    spark.sparkContext.addPyFile(shared)
    spark.conf.set("spark.tidemark.shipped", "true")


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a job's rows as a Parquet table under the work folder and read them back:
    the sink of jobs whose output is a table, in parallel, not through the driver."""
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
