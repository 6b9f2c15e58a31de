"""Versioned Parquet tables published by one atomic step.

Plain Parquet has no MERGE and no atomic overwrite, so a table is a folder of immutable data
folders plus one small marker file per version. Every attempt to publish writes a data folder of its
own and then creates the next version's marker, which names that folder. Nothing is deleted or replaced:
readers take the highest marker, so they see either the whole old version or the whole new one, and
what a stopped attempt leaves behind is never read. All file operations go through the Hadoop
FileSystem of the table path, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "_versions"


class VersionTaken(RuntimeError):
    """Another writer published this version first."""


def row_digest(columns: list[str]) -> Column:
    """A hash of a row's values that also tells which of them are null, as a number that can be summed."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


class VersionMarkers:
    """The markers of a table: files named by version number, each created once and never changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/{VERSIONS}"
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbered(self) -> dict[int, int]:
        """Length of every marker by its number; one without content belongs to a writer that stopped."""
        folder = self._Path(self.folder)
        if not self._fs.exists(folder):
            return {}
        return {int(st.getPath().getName()): st.getLen() for st in self._fs.listStatus(folder) if st.getPath().getName().isdigit()}

    def latest(self) -> int | None:
        return max((n for n, length in self._numbered().items() if length), default=None)

    def next(self) -> int:
        return max(self._numbered(), default=0) + 1

    def content(self, version: int) -> str:
        stream = self._fs.open(self._Path(f"{self.folder}/{version}"))
        try:
            jio = self.spark.sparkContext._jvm.java.io
            return jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def create(self, version: int, content: str) -> None:
        """Publish a version. Fails, and changes nothing, when another writer was first."""
        final = self._Path(f"{self.folder}/{version}")
        taken = VersionTaken(f"version {version} in {self.folder} was published by another writer")
        local = self._fs.getUri().getScheme() == "file"
        if local:  # Hadoop's local file system does not create exclusively
            self._fs.mkdirs(final.getParent())
            if not self.spark.sparkContext._jvm.java.io.File(final.toUri().getPath()).createNewFile():
                raise taken
        try:
            out = self._fs.create(final, local)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise taken from error
            raise
        try:
            out.write(bytearray(content.encode("utf-8")))
        finally:
            out.close()


    def remove(self, folder: str) -> None:
        """Remove a data folder that the caller wrote and does not publish."""
        self._fs.delete(self._Path(f"{self.folder.rsplit('/', 1)[0]}/{folder}"), True)


class VersionedTable:
    """A table folder ``root`` holding data folders and the markers of its versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers = VersionMarkers(spark, self.root)

    def current_version(self) -> int | None:
        return self._markers.latest()

    # reads -----------------------------------------------------------------------------------
    def exists(self) -> bool:
        return self.current_version() is not None

    def version_path(self, version: int) -> str:
        return f"{self.root}/{json.loads(self._markers.content(version))['folder']}"

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        # Files of an empty table do not tell its columns, so the marker does.
        found = json.loads(self._markers.content(v))
        return self.spark.read.schema(schema or T.StructType.fromJson(found["schema"])).parquet(f"{self.root}/{found['folder']}")

    # writes ----------------------------------------------------------------------------------
    def publish(
        self,
        df: DataFrame,
        partition_by: list[str] | None = None,
        max_records_per_file: int | None = None,
        cluster_by: list[str] | None = None,
    ) -> int:
        """Write ``df`` completely as the next version, then create its marker.

        ``partition_by`` lays the version out in folders (e.g. a day column); ``cluster_by``
        (at most four columns) sorts rows within each file so Parquet statistics prune well.
        """
        if cluster_by:
            if len(cluster_by) > 4 or len(set(cluster_by)) != len(cluster_by):
                raise ValueError("cluster by at most four distinct columns")
            df = df.sortWithinPartitions(*cluster_by)
        version = self._markers.next()
        folder = f"data-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(f"{self.root}/{folder}")
        self._markers.create(version, json.dumps({"folder": folder, "schema": df.schema.jsonValue()}))
        return version

    def publish_changes(self, df: DataFrame) -> int:
        """Publish ``df`` unless the current version holds the same rows; returns the version that does."""
        version, folder = self._markers.next(), f"data-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")
        digest = [str(x) for x in written.agg(F.count("*"), F.sum(row_digest(df.columns))).first()]
        current = self.current_version()
        about = {"schema": df.schema.jsonValue(), "digest": digest}
        if current is not None and about.items() <= json.loads(self._markers.content(current)).items():
            self._markers.remove(folder)
            return current
        self._markers.create(version, json.dumps({"folder": folder, **about}))
        return version

    def append(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Publish the current version plus ``df`` as a new version (copy-on-write append)."""
        current = self.read()
        combined = df if current is None else current.unionByName(df)
        return self.publish(combined, partition_by=partition_by)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class AppendLog:
    """An append-only table (ledger, run log, watermark commits): each append adds new files."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("append").parquet(self.root)

    def read(self) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.root)


LEDGER_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("schema_fingerprint", T.StringType()),
    T.StructField("content_digest", T.StringType()), T.StructField("version", T.LongType()),
])


class PublicationLedger:
    """Remembers (target, schema fingerprint, content digest) of every publication, so the
    same staged content is never published twice to the same target."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = AppendLog(spark, root, LEDGER_SCHEMA)

    def published_version(self, target: str, schema_fingerprint: str, content_digest: str) -> int | None:
        hit = (
            self.log.read()
            .filter((F.col("target") == target) & (F.col("schema_fingerprint") == schema_fingerprint)
                    & (F.col("content_digest") == content_digest))
            .select("version").limit(1).collect()
        )
        return hit[0]["version"] if hit else None

    def record(self, target: str, schema_fingerprint: str, content_digest: str, version: int) -> None:
        self.log.append(self.spark.createDataFrame([(target, schema_fingerprint, content_digest, version)], LEDGER_SCHEMA))


def publish_once(table: VersionedTable, ledger: PublicationLedger, df: DataFrame, schema_fingerprint: str, content_digest: str) -> int:
    """Publish ``df`` unless this content was already published to ``table``; returns the
    version that holds it."""
    done = ledger.published_version(table.root, schema_fingerprint, content_digest)
    if done is not None:
        return done
    version = table.publish(df)
    ledger.record(table.root, schema_fingerprint, content_digest, version)
    return version
