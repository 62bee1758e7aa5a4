"""Company-registry analytics on Apache Spark.

The package turns the monthly open-data company registry (establishments,
companies, tax-regime options and two lookups) into an enriched,
state-partitioned table and answers searches, "new since the previous
publication" diffs, exports, data-quality gates and audit-log summaries,
all as Spark DataFrame plans.

Sub-packages:

* ``sources``   -- reading landed tables, raw CSV lines and landing listings.
* ``functions`` -- pure ``Column`` expressions (folding, formatting, parsing).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks.
* ``plans``     -- multi-step jobs with side effects (refresh, export, promotion).
* ``streaming`` -- Structured Streaming forms of the incremental jobs.
* ``jobs``      -- ready-made jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
