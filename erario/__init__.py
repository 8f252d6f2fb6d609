"""erario: Spark jobs for municipal budget data.

The package reads a registry of government entities and the two-monthly
budget execution reports that municipalities file, keeps the liquidated
education expenses, maintains a Parquet star schema (cities, periods,
accounts, fiscal facts, school indicators) and computes the education
spending reports built on it.

Layout:

* ``functions``  column expressions: text cleaning, number parsing, the
  budget rules (liquidated, education, year-to-date, parent accounts),
  size classes, period keys and display formats.
* ``sources``    readers for the raw tables and saved API responses, and
  the snapshot-based warehouse.
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``plans``      jobs that take a Spark session and a table folder.
* ``streaming``  Structured Streaming variants of the load and reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
