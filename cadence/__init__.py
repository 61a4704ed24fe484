"""cadence: Spark jobs that turn raw music-app logs, sensor readings and bike-share
trips into star schemas, keyed lookup tables, curated lake zones and reports.

Layout
------
- ``cadence.sources``    readers for JSON, CSV, Parquet and catalog tables
- ``cadence.sinks``      writers and table lifecycle (create, drop, append, replace, upsert)
- ``cadence.functions``  scalar ``Column`` helpers (epoch conversion, calendar parts, casts, keys)
- ``cadence.operators``  reusable DataFrame operators (filters, joins, bag expansion, top-k, checks)
- ``cadence.plans``      the datasets and reports, as DataFrame -> DataFrame functions
- ``cadence.streaming``  incremental and Structured Streaming jobs
- ``cadence.jobs``       entry points that read a folder of tables and run one job
"""

__version__ = "0.1.0"
