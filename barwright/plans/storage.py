"""Stored tables whose months are replaced one by one, written through Spark only."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "turn long, month string, folder string, input string"


def month_of(event_ts: str = "event_ts") -> Column:
    """The calendar month of a bar time as text; ``none`` for null."""
    return F.coalesce(F.date_format(event_ts, "yyyy-MM"), F.lit("none"))


def months_in(rows: DataFrame) -> list[str]:
    """The months of ``rows``: a short list, however many rows there are."""
    return [r[0] for r in rows.select(month_of()).distinct().collect()]


class MonthlyTable:
    """A table of rows with ``event_ts`` whose months are replaced one by one.

    New content of a month goes to a new folder.  One append to the log then makes
    all months written together current, so a stop before it leaves the table as it
    was, and no file is ever replaced or removed.  The same append records the inputs
    behind the change, such as a delivery's id, so that a job can tell what it has
    already taken in.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).json(f"{self.path}/_months")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def is_new(self) -> bool:
        return self._log().isEmpty()

    def files(self) -> dict[str, str]:
        """The folder that holds each month."""
        newest = self._log().where("month IS NOT NULL").groupBy("month").agg(F.max_by("folder", "turn").alias("folder"))
        return {r["month"]: f"{self.path}/{r['folder']}/month={r['month']}" for r in newest.collect() if r["folder"]}

    def inputs(self, wanted: Column) -> list[str]:
        """Recorded inputs for which ``wanted``, a condition on ``input``, holds."""
        rows = self._log().where(F.col("input").isNotNull() & wanted).orderBy("turn", "input")
        return [r["input"] for r in rows.collect()]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """All rows, or those of some months."""
        paths = [p for m, p in self.files().items() if months is None or m in months]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, months: list[str] | None = None, inputs: list[str] | None = None) -> None:
        """Make ``rows`` the content of ``months``, by default of those they are in."""
        folder = f"rows-{uuid.uuid4().hex}"
        (rows.select(*self.schema.names, month_of().alias("month")).hint("rebalance", "month")
         .write.partitionBy("month").parquet(f"{self.path}/{folder}"))
        stored = self.spark.read.schema("month string").parquet(f"{self.path}/{folder}")
        written = [r[0] for r in stored.distinct().collect()]
        turn = 1 + (self._log().agg(F.max("turn")).first()[0] or 0)
        entries = [(turn, m, folder if m in written else None, None) for m in (written if months is None else months)]
        entries += [(turn, None, None, i) for i in inputs or []]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").json(f"{self.path}/_months")
