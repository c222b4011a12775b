"""Categories as numbers: the label's mean per category, for Spark ML pipelines.

Trucks, contractors and branches have far too many values for indicator columns.
The encoder replaces each by the smoothed mean of the label over training rows.
The fitted model keeps its means as a table and saves them with the pipeline, so a
pipeline that is loaded again scores new rows without any outcome column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.skew import salted_join

PRIOR_WEIGHT = 20.0
FOLDS = 5


def _share(x: Column) -> Column:
    return F.coalesce(F.try_divide(x["_s"], x["_n"]), F.lit(0.0))


class MeanEncodingModel(Model, MLReadable, MLWritable):
    """Adds ``name``: the mean of the label for the row's ``column``, from a table of sums.

    ``table`` has one row per category with sums ``_s`` and counts ``_n`` over the
    training rows outside each fold, and over all of them in the last place. The row
    with a NULL category holds the totals, which serve unknown categories.
    """

    def __init__(self, column: str = "", name: str = "", table: DataFrame | None = None,
                 prior_weight: float = PRIOR_WEIGHT):
        super().__init__()
        self.column, self.name, self.table = column, name, table
        self.prior_weight = prior_weight

    def _encode(self, rows: DataFrame, slot: Column) -> DataFrame:
        totals = self.table.where(F.col("_category").isNull())
        prior = totals.select(F.transform(F.arrays_zip("_s", "_n"), _share).alias("prior")).scalar()
        keyed = rows.withColumns({"_key": F.col(self.column).cast("string"), "_slot": slot})
        out = salted_join(keyed, self.table.where(F.col("_category").isNotNull()), F.col("_key"),
                          F.col("_category"), "left")
        mean = (F.coalesce(F.get("_s", "_slot"), F.lit(0.0))
                + F.lit(self.prior_weight) * F.get(prior, F.col("_slot"))) / (
            F.coalesce(F.get("_n", "_slot"), F.lit(0)) + F.lit(self.prior_weight))
        return out.withColumn(self.name, mean).drop("_key", "_slot", "_category", "_s", "_n")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._encode(dataset, F.lit(FOLDS))

    def transform_training(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Encode the training rows themselves, each from the other folds only.

        So a row's own label never reaches its features.
        """
        return self._encode(rows, fold_of(row_id))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: MeanEncodingModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sc, {
            "column": m.column, "name": m.name, "prior_weight": m.prior_weight})
        m.table.write.parquet(f"{path}/table")


class _Reader(MLReader):
    def load(self, path: str) -> MeanEncodingModel:
        spark = SparkSession.active()
        saved = DefaultParamsReader.loadMetadata(path, spark)
        model = MeanEncodingModel(saved["column"], saved["name"],
                                  spark.read.parquet(f"{path}/table"), saved["prior_weight"])
        model._resetUid(saved["uid"])
        return model


def fold_of(row_id: str) -> Column:
    return F.pmod(F.xxhash64(row_id), F.lit(FOLDS)).cast("int")


def fit_mean_encoding(rows: DataFrame, row_id: str, column: str, label: str, name: str,
                      prior_weight: float = PRIOR_WEIGHT) -> MeanEncodingModel:
    """Means of ``label`` per ``column`` over the training ``rows``, shrunk to the global mean."""
    value, slot = F.col(label).cast("double"), fold_of(row_id)

    def beside(total: Callable[[Column], Column]) -> Column:
        return F.array(*[total(F.when(slot != F.lit(k), value)) for k in range(FOLDS + 1)])

    totals = rows.select(F.lit(None).cast("string").alias("_category"), beside(F.sum).alias("_s"),
                         beside(F.count).alias("_n"))
    table = (rows.where(F.col(column).isNotNull())
             .groupBy(F.col(column).cast("string").alias("_category"))
             .agg(beside(F.sum).alias("_s"), beside(F.count).alias("_n")))
    return MeanEncodingModel(column, name, table.unionAll(totals), prior_weight)
