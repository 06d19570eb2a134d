"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyframe") -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC, Arrow on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (local runs and tests) a fresh folder is made under the system temp dir;
    a cluster's executors could not share that, so there it is an error.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tallyframe-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, as compressed columns, and read it back."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scanned input over the cluster's cores before CPU-heavy work.

    A small file of few, heavy rows (stored pages, a table fed to a model
    fit) is read as a single split, so everything after it would run in one
    task.  When the input has fewer partitions than the default parallelism
    it is hash-partitioned on ``keys`` (unique row keys, so no partition is
    hot) into that many partitions.  A large input already read in enough
    splits is returned as it is and pays no shuffle.

    Call it on scans and narrow steps over them only: the partition count
    is read from the plan, which must not contain a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Python UDFs and Arrow batch functions are pickled by reference to their
    module, so workers need the package.  It is zipped in memory, written
    into a new folder under the shared checkpoint folder through Hadoop's
    file system API, and distributed with ``addPyFile``; nothing is done
    when the workers can already import it from their own environment.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped or os.environ.get("TALLYFRAME_INSTALLED") == "1":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{checkpoint_dir(spark).rstrip('/')}/package-{uuid.uuid4().hex}/tallyframe.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(path.toString())
    _shipped.add(app)
