"""Bucketed catalog layout of the activity tables, for joins without shuffles.

Reports join dispatches to themselves (the current-version check) and to
their stops on ``dispatch_id``. Written once as catalog tables bucketed and
sorted by ``dispatch_id``, both sides of those joins arrive already
partitioned alike, so Spark plans them without an exchange. Charges are not
bucketed by ``dispatch_id``: stop-level charges have it NULL and would all
fall into one bucket.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from waybill.sources.tables import SCHEMAS, Tables

BUCKETED = {"dispatches": "dispatch_id", "dispatch_stops": "dispatch_id"}
PLAIN = [name for name in SCHEMAS if name not in BUCKETED]


def write_catalog_layout(spark: SparkSession, source: Tables, database: str, location: str,
                         buckets: int) -> Tables:
    """Write every table of ``source`` into ``database`` (files under ``location``).

    Activity tables are bucketed by their join key; the rest are plain tables.
    Each table gets its own new folder under ``location``; existing tables of
    the same name are left as they are, so choose a new database per layout.
    Returns a bundle reading the new tables.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_database'")
    for name in SCHEMAS:
        writer = source[name].write.format("parquet").option("path", f"{location}/{name}")
        if name in BUCKETED:
            key = BUCKETED[name]
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    return Tables.from_catalog(spark, database)
