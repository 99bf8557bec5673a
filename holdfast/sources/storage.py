"""Hadoop file system helpers for paths, small JSON documents and the session's checkpoint directory."""

import atexit
import json
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    A local session without one falls back to a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, with the scheme and host that non-Spark clients need."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists; otherwise raise ``FileNotFoundError`` describing what was expected."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in an existing directory."""
    file_system, hadoop_path = locate(spark, path)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's ``uri`` from Spark's file listing, because file sources yield no rows for empty files."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint the files under a path by name, size and modification time, without reading their contents."""
    files_df = spark.read.load(
        require_path(spark, path, "input"), "binaryFile", recursiveFileLookup=True
    )
    count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{qualify_path(spark, path)}: {count} files, {digest}"


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a temporary file and rename it, so that readers never see a partial write."""
    content = json.dumps(document, indent=2).encode()
    hadoop, (file_system, hadoop_path) = spark._jvm.org.apache.hadoop.fs, locate(
        spark, path
    )
    temp_path = hadoop.Path(
        hadoop_path.getParent(), f".{hadoop_path.getName()}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str, description: str = "document") -> Any:
    """Read a JSON document written by ``write_json``."""
    file_system, hadoop_path = locate(spark, require_path(spark, path, description))
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
