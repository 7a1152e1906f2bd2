"""parcelkit: parcel-delivery and customer-marketing analytics on Spark.

The package turns landed shipment announcements and tracking events into a
clean shipment master, builds customer cohorts and marketing segments, reports
delivery shares, cleans opt-in lists and exports results. Every job is a
DataFrame plan made of built-in Spark expressions, so Catalyst pushes filters
to the scans and AQE sizes shuffles at run time.

Layout:

* ``functions``  column expressions shared by the jobs (keys, dates, phones,
  JSON fields, rounded shares).
* ``sources``    table readers with schema checks, CSV list readers and the
  single-file exports.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      complete jobs taking ``(spark, data_dir, ...)``: read the
  tables, run the operators, write the outputs they promise.
* ``streaming``  incremental and streaming maintenance of the same tables.
"""

DEFAULT_AS_OF = "2024-10-31 00:00:00"
DEFAULT_SINCE = "2023-01-01 00:00:00"

__all__ = ["DEFAULT_AS_OF", "DEFAULT_SINCE"]
