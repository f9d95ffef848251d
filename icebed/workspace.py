"""Where jobs keep checkpoints and the files they write.

Jobs cut long lineages with ``checkpoint()`` and keep streaming progress and
output tables in the shared folder named by the ``spark.checkpoint.dir``
setting.  The folder must be visible to every executor (HDFS, S3, a shared
mount); the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    On a cluster the folder must be configured.  Only a local-mode session
    (one machine, where a local folder is visible to every task) without a
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="icebed-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


#: Most bytes of rows that are handed to a Python task at a time, where the session sets no limit.
BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python tasks by size, as 10,000 long texts at a time would fill an executor's memory."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if limit not in spark.conf.getAll:
        spark.conf.set(limit, str(BATCH_BYTES))


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job's outputs, distinct per input location.

    Re-running a job on the same input replaces its earlier outputs; a job run on
    another input never touches them.
    """
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/icebed/{job}/{tag}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report) through the Hadoop file system API,
    so it lands on whatever storage the path names; replaces an existing file."""
    fs, p, _ = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_file`."""
    return "\n".join(r.value for r in spark.read.text(path).collect()) + "\n"


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside ``folder`` that end with ``suffix``."""
    fs, p, _ = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def remove_tree(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the calling job created in this run."""
    fs, p, _ = _fs_and_path(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """The path of ``folder`` for ordinary file access, or None if it is on another kind of storage."""
    fs, p, _ = _fs_and_path(spark, folder)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(path, length, modification time) of a file or folder, so cached results
    derived from it are not reused after it changes."""
    fs, p, _ = _fs_and_path(spark, path)
    st = fs.getFileStatus(p)
    return (path, st.getLen(), st.getModificationTime())


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, p, _ = _fs_and_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()
