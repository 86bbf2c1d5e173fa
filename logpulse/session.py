"""Session settings and shared scratch folders for logpulse jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every logpulse job relies on.  Time arithmetic is done in UTC;
# the window-group-limit threshold is raised so that the "latest 1440 per
# service" history cap is applied before the shuffle, not after it.
# Streaming state lives in RocksDB (off the JVM heap, so windows kept open by
# the watermark do not have to fit in executor memory); a query restarted
# from an existing checkpoint keeps the provider recorded there.
JOB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Of a key that stands twice in a JSON object, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logpulse", driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings logpulse expects."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**JOB_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of JOB_SETTINGS to an existing session."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be a shared file system.  It is only invented
    (as a local temporary folder) when the session runs in local mode and
    no folder was configured, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for logpulse jobs")
    root = tempfile.mkdtemp(prefix="logpulse-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder is not created; jobs write into it.  Each call gives a new
    path, so reruns never see each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/logpulse/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table `name` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write `data` to `path` on whatever file system the path names (local or shared)."""
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(data)
        return
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ship_package(spark: SparkSession) -> None:
    """Make the logpulse package importable by Python workers (once per application).

    Jobs with pandas UDFs need it on executors; this zips the installed
    package into the shared checkpoint folder and adds it with addPyFile, as
    `spark-submit --py-files` would.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{scratch_path(spark, 'pyfiles')}/logpulse.zip"
    _write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    # Stateful streams also start a worker beside the driver, which takes no such files.
    beside = os.path.dirname(package_dir)
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys([*paths, beside])))
    _SHIPPED.add(sc.applicationId)
