"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor, so it is read from the session. Only a local
    session without one (tests, a laptop) gets a private temporary folder; a cluster session
    without the setting is an error rather than a silent write to one machine's disk.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="widetable-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back. Later steps neither repeat its work nor
    depend on executors that may be lost, and nothing stays in their memory."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _code_digest() -> str:
    """Digest of this library's source files, so saved results never outlive the code."""
    import hashlib
    from importlib.resources import files

    h = hashlib.sha1()

    def add(folder) -> None:
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                add(entry)
            elif entry.name.endswith(".py"):
                h.update(entry.read_bytes())

    add(files("widetable"))  # also inside a zipped package
    return h.hexdigest()


_CODE_DIGEST: list[str] = []


def input_fingerprint(spark: SparkSession, paths: list[str], *params) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times), of
    ``params`` and of the library's code: equal digests mean the same inputs, settings and code."""
    import hashlib

    if not _CODE_DIGEST:
        _CODE_DIGEST.append(_code_digest())
    h = hashlib.sha1(repr(params).encode())
    h.update(_CODE_DIGEST[0].encode())
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file ``path`` holding ``text``. It is written under another name and then
    renamed, so a run that stops half-way leaves no partial file; an existing file stays."""
    target, fs = _fs(spark, path)
    if fs.exists(target):
        return
    part, _ = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}.tmp")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.rename(part, target)


def saved_output(spark: SparkSession, name: str, key: str) -> str | None:
    """The folder of a completed earlier run of job ``name`` over inputs with digest ``key``, or
    None. A run is complete once its marker, naming its folder, has been published."""
    p, fs = _fs(spark, f"{shared_dir(spark)}/{name}-{key}.done")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        folder = reader.readLine()
    finally:
        stream.close()
    return folder or None


def mark_complete(spark: SparkSession, name: str, key: str, folder: str) -> None:
    """Publish ``folder`` as the completed run for (``name``, ``key``), after all its outputs are
    written. A run that stops before this point is never read; the next run starts afresh."""
    publish(spark, f"{shared_dir(spark)}/{name}-{key}.done", folder)


def materialized(spark: SparkSession, name: str, inputs: list[str], params: tuple, build) -> str:
    """Folder of a derived table, written once per distinct inputs, parameters and code.

    ``build(folder)`` writes the table's files under ``folder`` (a fresh folder of this run);
    the folder is published only after ``build`` returns, so readers never see a partial write.
    A later call with the same fingerprint reads the published folder instead of rebuilding.
    """
    key = input_fingerprint(spark, inputs, name, *params)
    folder = saved_output(spark, name, key)
    if folder is None:
        folder = new_output_dir(spark, name)
        build(folder)
        mark_complete(spark, name, key, folder)
    return folder
