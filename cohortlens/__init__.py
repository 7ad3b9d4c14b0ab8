"""Cohort risk analytics on Spark.

The library turns tables of health check-up records into data-quality
profiles, derived features and risk flags, prevalence reports across
population groups, classifier and clustering jobs, and exported report
tables.  Every step is a DataFrame or ``pyspark.ml`` transformation that
runs on a Spark cluster; only model-sized results reach the driver.

Subpackages:

* ``functions``  - column expressions (BMI, bands, risk flags, labels).
* ``sources``    - table loading, CSV line parsing, catalog and CSV sinks.
* ``operators``  - current-record selection, quality checks, summaries.
* ``evaluation`` - model-independent evaluators of scored tables.
* ``models``     - feature preparation and model fitting.
* ``plans``      - end-to-end jobs (feature/clean tables, ingest, upsert).
* ``streaming``  - Structured Streaming versions of the live reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
