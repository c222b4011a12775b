"""The table bundle reads Parquet folders, other formats and catalog tables alike."""

import contextlib
import io
import os
import tempfile

from tests.compare import rows_of
from tests.conftest import data_root
from waybill.plans import invoice
from waybill.sources.tables import SCHEMAS, Tables


def test_catalog_and_csv_bundles_give_the_same_invoice(spark):
    folder = os.path.join(data_root(), "sf0.001")
    parquet = Tables(spark, folder)
    csv_folder = tempfile.mkdtemp(prefix="waybill-csv-")
    for name in ("dispatches", "dispatch_stops", "accessorial_charges", "trucks", "branches"):
        df = parquet[name]
        df.write.option("header", True).csv(f"{csv_folder}/{name}.csv")
        df.createOrReplaceTempView(name)
    want = rows_of(invoice.location_invoice(parquet, "20171104").collect())
    assert rows_of(invoice.location_invoice(Tables(spark, csv_folder, fmt="csv"),
                                            "20171104").collect()) == want
    assert rows_of(invoice.location_invoice(Tables.from_catalog(spark),
                                            "20171104").collect()) == want
    assert Tables.from_catalog(spark)["branches"].schema == SCHEMAS["branches"]
