"""Stored result tables of the streaming jobs.

A table is a Parquet folder with a sub-folder for each part, such as a crawl date. A batch reads the parts that its
rows touch, writes what they become to a work folder, and Spark's dynamic partition overwrite then puts these rows
in the place of the old ones; files of other parts stay as they are.

No table changes before the merged rows of all tables are written. A batch that is run again after a crash finds
them there and only repeats the last step, so nothing is added twice. Where Delta Lake or Apache Iceberg is
installed, :meth:`Store.merge` corresponds to a ``MERGE INTO`` of its tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.session import new_run_folder
from caseflow.sources.tables import path_exists
from caseflow.streaming.merge import replace_rows, upsert_newest
from caseflow.streaming.tables import TABLES, WHOLE, Table, date_part


def together(*steps: Callable[[], object]) -> list:
    """Run independent Spark jobs at the same time, so that small ones share the executors. Returns their results."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def _part(table: Table) -> Column:
    return F.expr(table.part_by).cast("string").alias("part")


class Store:
    """The tables of one job under the folder ``root``, as one batch sees and changes them.

    ``work`` is a folder for this batch alone. A batch that is run again must get the same one.
    """

    def __init__(self, spark: SparkSession, root: str, work: str, tables: Mapping[str, Table] = TABLES):
        self.spark, self.root, self.work, self.tables = spark, root.rstrip("/"), work, tables
        self._changed: dict[str, DataFrame] = {}

    def _load(self, name: str, path: str) -> DataFrame:
        schema = self.tables[name].schema
        if not path_exists(self.spark, path):
            # Spark plans nothing for rows that can't exist, whereas rows made from a Python list take tasks with Python workers.
            columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in T.StructType.fromDDL(schema)]
            return self.spark.range(1).where("false").select(*columns, F.lit("").alias("part"))
        return self.spark.read.schema(f"{schema}, part string").parquet(path)

    def read(self, name: str, touched: DataFrame | None = None) -> DataFrame:
        """A table's rows, or those of the parts that the rows of ``touched`` belong to."""
        rows = self._load(name, f"{self.root}/{name}")
        if touched is not None and self.tables[name].part_by != WHOLE:
            # One text for each part, of which a batch touches few.
            rows = rows.where(F.col("part").isin([r[0] for r in touched.select(_part(self.tables[name])).distinct().collect()]))
        return rows.drop("part")

    def merge(self, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the stored rows of all parts that ``touched`` belongs to by what ``change`` makes of them.

        Returns the new rows of these parts. The table itself changes with :meth:`publish`.
        """
        path = f"{self.work}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            rows = change(self.read(name, touched)).select("*", _part(self.tables[name]))
            if self.tables[name].part_by != WHOLE:
                # Few files for each part, yet a large part is split.
                rows = self.spark.sql("SELECT /*+ REBALANCE(part) */ * FROM {rows}", rows=rows)
            rows.write.mode("overwrite").parquet(path)
        self._changed[name] = self._load(name, path)
        return self._changed[name].drop("part")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace the parts that ``rows`` belong to by ``rows``, which must not be read from a stored table."""
        self._changed[name] = rows.select(*self.tables[name].columns, _part(self.tables[name]))

    def publish(self) -> None:
        """Let the changed parts take their place in the tables."""
        def overwrite(name: str, rows: DataFrame) -> None:
            (rows.write.partitionBy("part").mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .parquet(f"{self.root}/{name}"))

        together(*(lambda name=name, rows=rows: overwrite(name, rows) for name, rows in self._changed.items()))


    def clear(self) -> None:
        """Remove the work folder. Only for a batch that will not be run again."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.work)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, root: str, name: str, date: str | None = None) -> DataFrame:
    """A stored table; with ``date``, the rows of that crawl date, for which other dates' files are not read."""
    rows = Store(spark, root, "")._load(name, f"{root.rstrip('/')}/{name}")
    if date is not None:
        rows = rows.where((F.col("part") == date_part(F.lit(date))) & (F.col("datetime") == date))
    return rows.drop("part")


def newest_date(spark: SparkSession, root: str, name: str) -> str | None:
    """The greatest crawl date of a table that is stored by date, found in its folder names and that folder."""
    rows = Store(spark, root, "")._load(name, f"{root.rstrip('/')}/{name}")
    newest = rows.agg(F.max("part")).first()[0]
    return newest and rows.where(F.col("part") == newest).agg(F.max("datetime")).first()[0]


def upsert_table(batch: DataFrame, folder: str, keys: Sequence[str], order: Sequence[str] | None = None, part_by: str = WHOLE) -> None:
    """Upsert any keyed ``batch`` into the Parquet table ``folder``, which has the batch's columns.

    With ``order``, a stored row is replaced only by a batch row with a greater ``order`` tuple; without it, by that of
    the batch. Other keys stay. ``part_by`` is an SQL expression over key columns that names a row's part of the table.
    """
    root, _, name = folder.rstrip("/").rpartition("/")
    store = Store(batch.sparkSession, root, new_run_folder(batch.sparkSession), {name: Table(batch.schema.toDDL(), part_by)})
    store.merge(name, batch, lambda old: upsert_newest(old, batch, keys, order) if order else replace_rows(old, batch, keys))
    store.publish()
    store.clear()
