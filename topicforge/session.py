"""Session settings the library relies on."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Repeated JSON keys keep the last value, as common JSON object mappers do; without this
# setting Spark's JSON-to-variant parser rejects such payloads.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ship_library() -> None:
    """Send this library's pandas functions to Python workers by value.

    Workers then need only pyspark, pandas and numpy, not an installed copy of this package.
    """
    import topicforge

    cloudpickle.register_pickle_by_value(topicforge)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs. Safe to call repeatedly."""
    ship_library()
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named in ``spark.checkpoint.dir`` or set with ``setCheckpointDir``, if any."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that jobs write: ``spark.checkpoint.dir``.

    On a local-mode session without that setting, a new folder under the system temporary
    directory is created and recorded as the checkpoint directory; a cluster must name a
    shared folder itself.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topicforge-"))
    return spark.sparkContext.getCheckpointDir()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI that names its store, also for a plain path or one like ``file:/folder``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(hpath).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()
