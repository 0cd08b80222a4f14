"""The lake's storage: Parquet tables under one root, registered in the catalog.

Tables are partitioned by day.  Writes replace only the partitions present in
the written data (dynamic partition overwrite), so reruns are idempotent and
other days survive; :meth:`Lake.replace_days` also clears days that came out
empty.  After a write the catalog learns the days written and drops cached file
listings, so readers see the replaced files.

Unpartitioned tables have two folders that take turns.  A new version is written
to the one not in use and then announced, so a failed write leaves the table as
it was.
"""

from __future__ import annotations

import uuid
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import stable, work_dir


class Lake:
    """Tables of one lake root, registered in a database of the session catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"quotelake_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lake":
        """A new lake in a fresh folder under the session's checkpoint root."""
        return cls(spark, work_dir(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        """Whether the table has been written, in this session or by an earlier run.

        A folder written by an earlier application is attached to this
        session's catalog (schema and day partitions are discovered from the
        files), so merges see what earlier runs stored.
        """
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return True
        if version := self._version(name):
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{self._folder(name, version)}'")
            return True
        try:
            found = self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return False
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} USING parquet LOCATION '{self.path(name)}'")
        described = self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}")
        partitioned = bool(described.where("col_name = '# Partition Information'").count())
        if partitioned:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
        return len(found.columns) > 0

    def _folder(self, name: str, version: int) -> str:
        return f"{self.path(name)}/data-{version % 2}"

    def _version(self, name: str) -> int:
        """Number of the last complete version of an unpartitioned table, or 0."""
        try:
            return self.spark.read.parquet(f"{self.path(name)}/versions").agg(F.max("version")).first()[0] or 0
        except AnalysisException:
            return 0

    def register(self, name: str, schema: T.StructType, partition_by: str = "DT_PARTITION") -> None:
        """Create the external table over its folder if it is not there yet."""
        if self.exists(name):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY (`{partition_by}`)"
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({cols}) USING parquet{parts} LOCATION '{self.path(name)}'"
        )

    def overwrite_partitions(
        self, df: DataFrame, name: str, partition_by: str = "DT_PARTITION", sort_by: tuple = ()
    ) -> list:
        """Replace exactly the partitions present in ``df`` and return their days; other days stay as they were.

        ``rebalance`` lets adaptive execution split a large day over several
        writers and merge small days, instead of one task per day.  ``sort_by``
        orders rows inside each file so Parquet row-group statistics on those
        columns let filters skip data.
        """
        written = Observation()
        out = df.observe(written, F.collect_set(partition_by).alias("days")).hint("rebalance", partition_by)
        if sort_by:
            out = out.sortWithinPartitions(partition_by, *sort_by)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(self.path(name))
        )
        try:
            return sorted(written.get["days"])
        except Py4JJavaError:  # an input known to be empty is planned away, and its metrics with it
            return []

    def overwrite(self, df: DataFrame, name: str) -> str:
        """Write a new version of an unpartitioned table and return its folder.

        ``rebalance`` lets adaptive execution merge small shuffle partitions,
        so a small merge table is not written as one tiny file per partition.
        """
        version = self._version(name) + 1
        df.hint("rebalance").write.mode("overwrite").parquet(self._folder(name, version))
        done = self.spark.range(1).select(F.lit(version).cast("long").alias("version"))
        done.coalesce(1).write.mode("append").parquet(f"{self.path(name)}/versions")
        return self._folder(name, version)

    def _register_days(self, name: str, partition_by: str, days: list) -> None:
        """Make written partitions known to the catalog and drop stale file listings."""
        if days:
            parts = " ".join(f"PARTITION (`{partition_by}` = DATE'{day}')" for day in days)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {parts}")
        self.spark.catalog.refreshTable(self.qualified(name))

    def write_partitions(
        self, df: DataFrame, name: str, schema: T.StructType, partition_by: str = "DT_PARTITION", sort_by: tuple = ()
    ) -> None:
        """Write the days present in ``df`` and register them."""
        self.replace_days(df, name, schema, [], partition_by, sort_by)

    def replace_days(
        self,
        df: DataFrame,
        name: str,
        schema: T.StructType,
        days: list,
        partition_by: str = "DT_PARTITION",
        sort_by: tuple = (),
    ) -> None:
        """Like :meth:`write_partitions`, but ``days`` without rows in ``df`` are cleared."""
        written = self.overwrite_partitions(df.select(*schema.fieldNames()), name, partition_by, sort_by)
        self.register(name, schema, partition_by)
        self._register_days(name, partition_by, written)
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields if f.name != partition_by)
        for day in sorted(set(days).intersection(self.stored_days(name)).difference(written)):
            part = f"PARTITION (`{partition_by}` = DATE'{day}')"
            self.spark.sql(f"INSERT OVERWRITE {self.qualified(name)} {part} SELECT {columns} WHERE false")
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {part}")

    def stored_days(self, name: str) -> list:
        """Days registered for a partitioned table, without reading its files."""
        if not self.exists(name):
            return []
        parts = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        values = [r[0].partition("=")[2] for r in parts]
        return sorted(date.fromisoformat(v) for v in values if v != "__HIVE_DEFAULT_PARTITION__")

    def write_table(self, df: DataFrame, name: str, schema: T.StructType) -> None:
        """Replace an unpartitioned table; readers keep the old version until the new one is complete."""
        folder = self.overwrite(df.select(*schema.fieldNames()), name)
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def days_of(self, days: DataFrame) -> list:
        """The distinct values of a one-column DataFrame of days, on the driver.

        Only for day keys: one value per calendar day, so the list is bounded
        by the calendar, not by the data.
        """
        return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)

    def partitions(self, name: str, column: str, days: list) -> DataFrame:
        """Rows of the given day partitions only.

        A literal ``IN`` list on the partition column is pruned at planning
        time, so only those folders are listed and read.
        """
        return self.table(name).where(F.col(column).isin(days))

    def sql(self, text: str, **params) -> DataFrame:
        """SQL over the lake; ``{name}`` placeholders become qualified table names."""
        return self.spark.sql(text.format(**{n: self.qualified(n) for n in self._names(text)}), args=params or None)

    def _names(self, text: str) -> list[str]:
        import string

        return [f for _, f, _, _ in string.Formatter().parse(text) if f]

    def stable(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the checkpoint folder, cutting its lineage.

        Needed before a job overwrites files it also reads from.
        """
        return stable(df)
