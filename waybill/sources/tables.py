"""Declared schemas of the raw inputs and a lazily loaded table bundle.

Tables are read with these schemas (no inference), one Parquet dataset per
table under a folder. Reads are lazy, so filters and column selections of each
job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()
MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payment_txns": _schema(
        ("transaction_id", _L), ("hps_number", _S), ("tr_date", _S), ("tr_amt", _S),
        ("ap_int", _S), ("ap_cur", _S), ("tr_code", _S), ("rev", _S), ("rev_tr_code", _S),
        ("loaded_at", _TS)),
    "posted_payments": _schema(
        ("transaction_ref", _S), ("dealer_number", _S), ("reversal_indicator", _S),
        ("posted_at", _TS)),
    "account_refs": _schema(("hps", _S), ("account_number", _S)),
    "branches": _schema(
        ("branch_id", _L), ("location", _S), ("division_id", _L), ("division_name", _S)),
    "trucks": _schema(("truck_name", _S), ("instance_id", _I), ("branch_id", _L)),
    "businesses": _schema(("uid", _L), ("business_code", _S)),
    "dispatches": _schema(
        ("dispatch_id", _L), ("date_key", _S), ("service_unit_name", _S), ("instance_id", _I),
        ("business_uid", _L), ("miles", T.DecimalType(9, 1)), ("client_total", MONEY),
        ("client_guarantee", MONEY), ("updated_at", _TS)),
    "dispatch_stops": _schema(
        ("stop_id", _L), ("dispatch_id", _L), ("not_delivery_reason", _I)),
    "accessorial_charges": _schema(
        ("charge_id", _L), ("charge_level", _S), ("dispatch_id", _L), ("stop_id", _L),
        ("rate_id", _L), ("charge_type_id", _I), ("charge_type", _S), ("rate_branch_id", _L),
        ("client_rate", MONEY)),
    "billing_adjustments": _schema(
        ("adjustment_id", _L), ("branch_id", _L), ("type_id", _I), ("date_key", _S),
        ("client_amount", MONEY), ("is_invoiced", _B)),
    "driver_compensation": _schema(
        ("business_uid", _L), ("week_end", _S), ("payback_amount", MONEY),
        ("vehicle_deposit", MONEY), ("bond_deposit", MONEY), ("admin_fee", MONEY),
        ("truck_amount", MONEY), ("issued_at", _TS)),
    "insurance_invoices": _schema(
        ("business_code", _S), ("month", _I), ("weekly_amount", MONEY)),
    "settlement_exports": _schema(
        ("line_id", _L), ("week_end", _S), ("ref_number", _S), ("business_code", _S),
        ("transaction_date", _S), ("description", _S), ("item", _S), ("price", _S),
        ("ar_account", _S), ("class", _S)),
}

# Reference tables grow with the number of sites, not with activity. Below this
# many rows they are broadcast to every task; above it Spark plans a shuffle join.
DIMENSION_BROADCAST_ROWS = 1_000_000

# Row counts of reference tables already checked in this application, by path.
_checked_rows: dict[tuple[str, str], int] = {}


class Tables:
    """The inputs of one run: each table read lazily with its declared schema.

    ``Tables(spark, folder)`` reads ``{folder}/{name}.parquet`` (or ``.csv``,
    ``.json``, ``.orc`` with ``fmt``); ``Tables.from_catalog(spark, "db")`` reads
    catalog tables ``db.<name>`` (for example bucketed or partitioned tables);
    ``Tables.of(spark, frames)`` wraps DataFrames built elsewhere (tests, streams).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None,
                 broadcast_rows: int = DIMENSION_BROADCAST_ROWS, fmt: str = "parquet",
                 catalog: str | None = None):
        self.spark = spark
        self.broadcast_rows = broadcast_rows
        self.fmt = fmt
        self.catalog = catalog
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._frames_given = set(self._frames)
        self._small: dict[str, DataFrame] = {}
        self._memo: dict[tuple, DataFrame] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, catalog: str = "",
                     broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> "Tables":
        """Tables of the session catalog, ``<catalog>.<name>`` (or plain names)."""
        return cls(spark, None, None, broadcast_rows, catalog=catalog)

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame],
           broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> "Tables":
        return cls(spark, None, frames, broadcast_rows)

    def path(self, name: str) -> str:
        if self.catalog is not None:
            return f"{self.catalog}.{name}" if self.catalog else name
        if self.folder is None:
            raise KeyError(f"table {name} was not supplied")
        return f"{self.folder}/{name}.{self.fmt}"

    def _read(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        if self.catalog is not None:
            df = self.spark.table(self.path(name))
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        reader = self.spark.read.schema(schema).format(self.fmt)
        if self.fmt == "csv":
            reader = reader.option("header", True)
        return reader.load(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def rows(self, name: str) -> int:
        """Row count of a table, counted once per application for tables read from a folder."""
        key = (self.spark.sparkContext.applicationId, self.path(name)) if (
            self.folder and self.catalog is None and name not in self._frames_given) else None
        if key is not None and key in _checked_rows:
            return _checked_rows[key]
        n = self[name].count()
        if key is not None:
            _checked_rows[key] = n
        return n

    def fits_broadcast(self, name: str, max_rows: int | None = None) -> bool:
        """Whether a table is small enough to broadcast (its row count is checked)."""
        limit = self.broadcast_rows if max_rows is None else max_rows
        return self.rows(name) <= limit

    def small(self, name: str, max_rows: int | None = None) -> DataFrame:
        """A reference table, marked for broadcast only after its row count is checked."""
        if name not in self._small:
            df = self[name]
            self._small[name] = F.broadcast(df) if self.fits_broadcast(name, max_rows) else df
        return self._small[name]

    def memo(self, key: tuple, build) -> DataFrame:
        """One DataFrame per derived relation, so every use shares one plan (and its exchanges)."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle with some tables replaced."""
        kept = {k: v for k, v in self._frames.items() if k not in frames}
        out = Tables(self.spark, self.folder, {**kept, **frames}, self.broadcast_rows, self.fmt,
                     self.catalog)
        out._frames_given = (self._frames_given - set(frames)) | set(frames)
        out._small = {k: v for k, v in self._small.items() if k not in frames}
        return out
