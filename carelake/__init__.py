"""carelake: a Spark-native health-insurance claims warehouse.

The package loads five raw tables (providers, members, procedures, diagnoses,
claims), cleans them into staging views, builds a star schema of five
dimensions and two facts, checks data quality, and answers the analytical and
monitoring questions a claims data team asks of that warehouse.  Everything is
expressed with the DataFrame API so Catalyst plans it and the cluster runs it.

Layout:

* ``carelake.functions`` - column expressions: money rounding, business rules.
* ``carelake.sources``   - schemas, raw-table readers, CSV landing files,
  the catalogue of stored tables, and the synthetic data generator.
* ``carelake.operators`` - DataFrame-to-DataFrame transformations: staging,
  surrogate keys, dimensions, facts, checks, reports, windows, graphs, models.
* ``carelake.plans``     - the jobs that store tables: ingest, build, checks,
  daily refresh, incremental merges.
* ``carelake.streaming`` - Structured Streaming versions of the feed monitors.
"""

__version__ = "0.1.0"
