"""Warehouse tables kept as Parquet folders that only grow by whole loads.

Every load writes its rows to a folder of its own and then adds one row to the
table's list of loads.  Readers see listed loads only, so a load that fails
half-way changes nothing, and a load that replaces earlier rows takes their
place in one step.  A load may replace everything before it, or some values of
the first partition column, such as one year.

* A **plain table** shows all rows of its loads.
* A **replacing table** shows the latest row per key: the greatest version,
  and of equal versions the row of the later load.
* A **summing table** shows one row per key with summed measures.
* A **group table** shows all rows per key that the last load with this key has.

All but plain tables can be compacted at any time: the merged rows
become a load that replaces the ones it was made from.

Tables have one writer at a time.  Files of replaced loads stay where they are
for readers that still use them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.operators.merge import latest_by_key, sum_by_key

#: Names the load of a row; names sort in the order of the loads.
LOAD = "carga"
_LOADS = "carga string, linhas long, substitui_tudo boolean, substitui array<int>, ate long"


@dataclass
class WarehouseTable:
    """A table with a fixed schema.

    ``partition_by`` columns are part of ``schema`` and become folder levels;
    the first one holds whole numbers.  ``sort_by`` orders rows inside each
    partition, so that readers can skip row groups.
    """

    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: Sequence[str] = ()

    def create(self, spark: SparkSession) -> None:
        """Start an empty list of loads, unless there is one."""
        self._load_row(spark, None, 0).where(F.lit(False)).write.mode("ignore").parquet(os.path.join(self.path, "loads"))

    def loads(self, spark: SparkSession) -> list[Row]:
        """The completed loads, oldest first: name, rows, what they replace and how far they read their source."""
        try:
            return sorted(spark.read.schema(_LOADS).parquet(os.path.join(self.path, "loads")).collect())
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return []
            raise

    def stored(self, spark: SparkSession) -> DataFrame:
        """All rows that no later load has replaced, with the name of their load in column ``carga``."""
        loads = self.loads(spark)
        first = max((i for i, load in enumerate(loads) if load.substitui_tudo), default=0)
        shown, replaced = [], F.lit(False)
        later: set[int] = set()
        for load in reversed(loads[first:]):
            if load.linhas:
                shown.append(os.path.join(self.path, "rows", f"{LOAD}={load.carga}"))
            if later:
                replaced |= (F.col(LOAD) == load.carga) & F.col(self.partition_by[0]).isin(*later)
            later |= set(load.substitui)
        schema = StructType([*self.schema.fields, StructField(LOAD, StringType())])
        if not shown:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", os.path.join(self.path, "rows")).parquet(*shown)
        return rows.where(~replaced).select(*schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        """What the table shows its readers."""
        return self.stored(spark).drop(LOAD)

    def append(
        self,
        df: DataFrame,
        replace: Sequence[int] = (),
        replace_all: bool = False,
        read_to: int | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> dict[str, int]:
        """Add the rows of ``df`` as one load and return their number as ``rows``, with ``metrics`` over them.

        ``replace`` names values of the first partition column whose earlier
        rows go, ``replace_all`` removes all of them.  Without rows nothing
        is loaded or replaced.  ``read_to`` notes a position in the source, for
        the next load to go on from.

        Rows are shuffled by partition, so each folder gets few files, and large
        partitions are split.  A shuffle by key ranges would first run the whole
        plan once more to sample the keys.
        """
        spark = df.sparkSession
        self.create(spark)
        order = [*self.partition_by, *self.sort_by]
        if self.partition_by:
            df = df.hint("rebalance", *[F.col(c) for c in self.partition_by])
        if order:
            df = df.sortWithinPartitions(*order)
        counted = Observation()
        df = df.observe(counted, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in (metrics or {}).items()])
        name = f"{len(self.loads(spark)) + 1:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(os.path.join(self.path, "rows", f"{LOAD}={name}"))
        found = {"rows": 0} | counted.get
        if found["rows"]:
            self._list(spark, name, found["rows"], replace_all, replace, read_to)
        return found

    def clear(self, spark: SparkSession) -> None:
        """Remove every row."""
        self.create(spark)
        self._list(spark, f"{len(self.loads(spark)) + 1:08d}-empty", 0, replace_all=True)

    def _list(self, spark: SparkSession, *load, **more) -> None:
        """The last step of a load: one file with one row, which Spark moves into place when it is complete."""
        self._load_row(spark, *load, **more).write.mode("append").parquet(os.path.join(self.path, "loads"))

    @staticmethod
    def _load_row(
        spark: SparkSession, name: str | None, rows: int, replace_all: bool = False, replace: Sequence[int] = (), read_to: int | None = None
    ) -> DataFrame:
        values = (name, rows, replace_all, F.array(*map(F.lit, replace)), read_to)
        columns = [column.split() for column in _LOADS.split(", ")]
        return spark.range(1, numPartitions=1).select(*[F.lit(v).cast(kind).alias(c) for (c, kind), v in zip(columns, values)])

    def compact(self, spark: SparkSession, parts: Sequence[int] = ()) -> dict[str, int]:
        """Store what readers see in place of the rows it was merged from.

        ``parts`` limits this to some values of the first partition column, such as years that have had many loads.
        """
        rows = self.read(spark)
        if parts:
            rows = rows.where(F.col(self.partition_by[0]).isin(*parts))
        return self.append(rows, replace=parts, replace_all=not parts)


@dataclass
class ReplacingTable(WarehouseTable):
    """Shows one row per ``key``: the greatest ``version``, then the latest load, then the greatest ``sequence``."""

    version: Sequence[str] = ()
    sequence: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return latest_by_key(self.stored(spark), self.key, self.version, [LOAD, *self.sequence]).drop(LOAD)


@dataclass
class SummingTable(WarehouseTable):
    """Shows one row per ``key`` with the sums of ``measures``; keys whose sums are all 0 have no row."""

    measures: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        summed = sum_by_key(self.stored(spark).drop(LOAD), [*self.partition_by, *self.key], self.measures)
        return summed.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])


@dataclass
class GroupTable(WarehouseTable):
    """Shows the rows of each ``key`` from the last load that has any.

    A row without a value in column ``filled`` says that its key has no rows any more.
    Groups are small, such as the lines of an order.
    """

    filled: str = ""

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self.stored(spark).withColumn("_last", F.max(LOAD).over(Window.partitionBy(*self.key)))
        return rows.where((F.col(LOAD) == F.col("_last")) & F.col(self.filled).isNotNull()).drop(LOAD, "_last")
