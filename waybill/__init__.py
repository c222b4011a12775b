"""waybill: billing, settlement and payment-reconciliation jobs on Spark.

The package is organised by concern:

* ``sources``   - declared table schemas, validated loads and file exports.
* ``functions`` - Column expressions (text matching, number parsing, calendars).
* ``operators`` - reusable DataFrame operators (current versions, exact ordered
  batches, bands, pivots, connected components, sketches).
* ``plans``     - the business reports and analyses built from those operators.
* ``streaming`` - Structured Streaming jobs over the same inputs.
* ``jobs``      - one entry point per named job, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
