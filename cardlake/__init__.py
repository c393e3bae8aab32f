"""cardlake: card-banking warehouse loads and reports as Spark DataFrame jobs.

The package turns raw bank feeds (card transactions, customers, branches, loan
applications and customer change requests) into curated tables, checks their
quality, applies customer changes in bulk or as a stream, and answers the
bank's reports.  Every operator takes and returns lazy DataFrames so that
Catalyst plans the whole job; only sources, sinks and gates run actions.

Layout:

* ``functions``  column expressions (formatting, parsing, validation rules)
* ``operators``  table-level transforms, aggregates, quality checks, updates
* ``sources``    feed readers and writers (JSON, HTTP, JDBC, catalog, snapshots)
* ``plans``      whole jobs that read a folder of feeds and run operators
* ``streaming``  Structured Streaming versions of the ingest and update jobs
"""

__version__ = "0.1.0"
