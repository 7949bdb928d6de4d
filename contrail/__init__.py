"""contrail: airline on-time analytics as Spark DataFrame jobs.

Packages:

* ``contrail.functions``  column expressions (date, clock and delay parsing)
* ``contrail.sources``    table schemas, Parquet and delimited-text readers, feed parsing
* ``contrail.sinks``      tab-separated report output
* ``contrail.operators``  reusable DataFrame steps (tail crediting, top-k lists, graphs...)
* ``contrail.plans``      the reports and checks, one function per query
* ``contrail.streaming``  Structured Streaming ingestion of delivered flight files
"""

__version__ = "0.1.0"
