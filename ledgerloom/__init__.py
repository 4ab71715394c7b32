"""Set-oriented procure-to-pay and stores analytics on Apache Spark.

Every job takes whole tables (or a stream) as DataFrames and returns DataFrames:
three-way matching of orders, receipts and invoices, order utilisation, tax and
payment calculations, duplicate-invoice screening, moving-average stock
valuation, approval tracking, table merges with audit trails and text repair.

Layout:

* ``functions``  -- column expressions shared by the jobs (money rounding,
  lenient text tests, Indian digit grouping, amounts in words, date shapes).
* ``operators``  -- DataFrame-to-DataFrame operators, one module per domain.
* ``sources``    -- table loading, JSON-array collections, snapshots, files.
* ``plans``      -- runnable jobs of ``(spark, folder)`` that read the tables
  from a folder of Parquet files and compose the operators.
* ``streaming``  -- Structured Streaming versions of the change-feed jobs.
"""

__version__ = "0.1.0"
