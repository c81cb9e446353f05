"""longstat: long-format official statistics on Spark.

The package turns landed statistical observation files and their SDMX
structure definitions into typed, labelled tables (Silver), a country-year
indicator table with target checks and anomaly flags (Gold), reconciliation
reports between two loads, data-quality audits and dashboard reports.

Every operator is a plain function over DataFrames, so Catalyst plans each
job as a whole; nothing is collected to the driver.

Subpackages:

* ``sources``   - table readers, landed CSV and structure-XML parsing, sinks
* ``functions`` - column expressions (number rule, flags, formatting)
* ``operators`` - Silver, Gold, codelists, reconciliation, audits, reports
* ``plans``     - runnable jobs that read a table folder and compose operators
* ``streaming`` - Structured Streaming versions of ingest and Gold refresh
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
