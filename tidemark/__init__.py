"""tidemark: Spark-native ETL and data-quality jobs for an online shop's raw exports.

The package is organised by role:

* ``tidemark.functions`` - column expressions (strict parsing, blank checks, rounding).
* ``tidemark.sources``   - typed readers for the raw tables, CSV-in-lines, JSON documents,
  the recorded paged HR API, and the sinks the jobs write to.
* ``tidemark.operators`` - reusable DataFrame operators (deduplication, quality checks,
  snapshot change detection, pivots, imputation, defect injection).
* ``tidemark.plans``     - the jobs and reports, one module per data domain.
* ``tidemark.streaming`` - Structured Streaming versions of the order jobs.
"""

__version__ = "0.1.0"
