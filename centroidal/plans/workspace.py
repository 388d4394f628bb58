"""Where jobs put the files they write, and file-system checks.

Jobs that must write folders (models, labels, checkpoints) and take no output
path write below the shared folder the session names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own.  Each call returns a new sub-folder, so
runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def shared_dir(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="centroidal-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Tables that carry the data volume; the others are catalogues of models and requests.
LARGE_TABLES = ("point_lines", "points", "partial_summaries")


def table(spark: SparkSession, tables_dir: str, name: str):
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A large table that arrives in fewer splits than the cluster has cores (a
    file written as one big row group) is spread once, so parsing and labelling
    use every core; inputs with enough splits are read as they are.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name in LARGE_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
