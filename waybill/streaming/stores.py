"""Stream sources and replay-safe result stores for micro-batch jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators.current import latest_rows
from waybill.sources.tables import SCHEMAS

BATCH = "batch_id"


def read_landing(spark: SparkSession, folder: str, table: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` with the table's declared schema.

    A micro-batch takes ``files_per_batch`` files; where one delivery lands as
    several files, naming their number keeps the delivery in one micro-batch.
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_or_empty(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class KeyedResults:
    """A result table maintained by micro-batches, one row per key.

    Each micro-batch appends its changed rows under ``batch_id=<id>``; nothing
    is ever removed. The current value of a key is its row from the highest
    batch; a batch replayed after a restart appends the same rows again, and
    those copies collapse when the table is read.
    """

    def __init__(self, folder: str, keys: list[str]):
        self.folder = folder
        self.keys = keys
        self._schema: T.StructType | None = None

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self._schema = df.schema
        (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH).parquet(self.folder))

    def current(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        if schema is None:
            raise ValueError("schema of an empty result store is unknown")
        stored = read_or_empty(spark, self.folder,
                               T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
        return latest_rows(stored, self.keys, BATCH, null_keys=True).drop(BATCH)


ATTEMPT = "attempt"


def _attempt_stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class BatchLog:
    """Rows of every micro-batch kept by batch id, so a batch can be replayed exactly.

    Each write of a batch is a new attempt folder; readers take the latest
    attempt of each batch, so a replay replaces its batch without deleting it.
    """

    def __init__(self, folder: str, schema: T.StructType | None = None):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumns({BATCH: F.lit(batch_id).cast("long"), ATTEMPT: F.lit(_attempt_stamp())})
         .write.mode("append").partitionBy(BATCH, ATTEMPT).parquet(self.folder))

    def _stored(self, spark: SparkSession) -> DataFrame:
        extra = [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        if self.schema is not None:
            return read_or_empty(spark, self.folder, T.StructType([*self.schema.fields, *extra]))
        return spark.read.parquet(self.folder)

    def read(self, spark: SparkSession, upto: int | None = None,
             include: bool = True) -> DataFrame:
        stored = self._stored(spark)
        if upto is not None:
            stored = stored.where(F.col(BATCH) <= upto if include else F.col(BATCH) < upto)
        return self._last_attempts(stored)

    @staticmethod
    def _last_attempts(stored: DataFrame) -> DataFrame:
        last = stored.groupBy(BATCH).agg(F.max(ATTEMPT).alias("__last"))
        # One small row per batch, so the rows themselves stay where they are.
        kept = stored.join(F.broadcast(last), [stored[BATCH] == last[BATCH],
                                               stored[ATTEMPT] == last["__last"]], "left_semi")
        return kept.drop(ATTEMPT)

    def upto(self, spark: SparkSession, batch_id: int, include: bool = True) -> DataFrame:
        return self.read(spark, batch_id, include).drop(BATCH)

    def only(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        stored = self._stored(spark).where(F.col(BATCH) == batch_id)
        return self._last_attempts(stored).drop(BATCH)
