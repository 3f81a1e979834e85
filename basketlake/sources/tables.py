"""Stored tables that change together.

A target folder keeps each table's data in folders that are written once and never changed, and a list of
versions. A version is one small file that names the folder of every table. A run writes its tables first
and then adds one version, so readers see all of its tables or none, and a run that stops on the way
changes nothing. Earlier versions stay readable and can be brought back::

    <target>/data/<run>/<table>/*.parquet
    <target>/versions/00000007.json      {"carts_table": "data/<run>/carts_table", ...}

A target can also be a JDBC URL, whose tables are overwritten one by one through Spark's ``jdbc`` source.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.session import materialize


class TableStore:
    """The tables at a target folder; each instance writes below a run folder of its own."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self._run = f"data/{uuid.uuid4().hex}"
        self._staged: dict[str, str] = {}

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.target}/{name}")

    def _files(self):
        return self._path("versions").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of all versions, the current one last."""
        files, folder = self._files(), self._path("versions")
        if not files.exists(folder):
            return []
        names = [entry.getPath().getName() for entry in files.listStatus(folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def tables(self, version: int | None = None) -> dict[str, str]:
        """Folder of each table in a version (by default the current one), relative to the target."""
        if version is None:
            known = self.versions()
            if not known:
                return {}
            version = known[-1]
        stream = self._files().open(self._path(f"versions/{version:08d}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def has(self, table: str) -> bool:
        return table in self.tables()

    def scan(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table of a version (by default the current one)."""
        found = self.tables(version)
        if table not in found:
            raise LookupError(f"no table {table} at {self.target}")
        return self.spark.read.parquet(f"{self.target}/{found[table]}")

    def stage(self, df: DataFrame, table: str, order: Sequence[str] = ()) -> DataFrame:
        """Write a table for the next version and read it back; with ``order`` rows are stored sorted, NULLs last."""
        if order:
            df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
        folder = f"{self._run}/{table}"
        df.write.mode("errorifexists").parquet(f"{self.target}/{folder}")
        self._staged[table] = folder
        return self.spark.read.parquet(f"{self.target}/{folder}")

    def stage_parts(self, df: DataFrame, table: str, by: str) -> list[str]:
        """Write parts of a table, one for each value of a column, for the next version; returns their names.

        Each part is replaced alone, so parts that are not written again keep their contents.
        """
        folder = f"{self._run}/{table}"
        df.write.mode("errorifexists").partitionBy(by).parquet(f"{self.target}/{folder}")
        found = [entry.getPath().getName() for entry in self._files().listStatus(self._path(folder)) if entry.isDirectory()]
        self._staged |= {f"{table}/{part}": f"{folder}/{part}" for part in found}
        return [f"{table}/{part}" for part in found]

    def scan_parts(self, table: str, schema: str) -> DataFrame:
        """Read all parts of a table as they stand, without the column that divides them; empty when there are none."""
        paths = [f"{self.target}/{folder}" for name, folder in self.tables().items() if name.startswith(f"{table}/")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(self, tables: Iterable[str]) -> int:
        """Make the named staged tables current in one step; tables not named keep their contents."""
        return self._add({table: self._staged[table] for table in tables})

    def restore(self, version: int) -> int:
        """Make the tables of an earlier version current again, as a new version; nothing is built or copied."""
        return self._add(self.tables(version), whole=True)

    def _add(self, changed: dict[str, str], whole: bool = False) -> int:
        known = self.versions()
        number = known[-1] + 1 if known else 1
        listed = changed if whole or not known else self.tables(known[-1]) | changed
        jvm, draft = self.spark._jvm, self._path(f"versions/_{uuid.uuid4().hex}")
        stream = self._files().create(draft, False)
        stream.write(bytearray(json.dumps(listed, indent=1).encode()))
        stream.close()
        # A rename that does not replace: of two runs that end together, one fails instead of undoing the other.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context.rename(draft, self._path(f"versions/{number:08d}.json"), options)
        return number

    def discard(self) -> None:
        """Delete what this run staged, when it will not be published."""
        self._files().delete(self._path(self._run), True)
        self._staged = {}


class JdbcTables:
    """The same steps for a database: tables are staged in the scratch folder and then overwritten one by one."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark, self.url = spark, url
        self._staged: dict[str, DataFrame] = {}

    def scan(self, table: str) -> DataFrame:
        return self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table).load()

    def stage(self, df: DataFrame, table: str, order: Sequence[str] = ()) -> DataFrame:
        self._staged[table] = materialize(df, table)
        return self._staged[table]

    def publish(self, tables: Iterable[str]) -> None:
        for table in tables:
            self._staged[table].write.format("jdbc").option("url", self.url).option("dbtable", table).mode("overwrite").save()

    def discard(self) -> None:
        self._staged = {}


def open_tables(spark: SparkSession, target: str) -> TableStore | JdbcTables:
    return JdbcTables(spark, target) if target.startswith("jdbc:") else TableStore(spark, target)


def scan_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a stored table as it stands."""
    return open_tables(spark, target).scan(table)
