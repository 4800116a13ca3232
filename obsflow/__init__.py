"""obsflow: a Spark-native warehouse for JSON observation messages.

Daily weather readings, station and measurement-type catalogs arrive as JSON
messages in one append-only landing table.  The package decodes them, keeps
the newest version of every record, merges dimensions and facts, builds the
temperature mart, finds missing station-days and plans the API requests that
fill them.  Everything is expressed with DataFrame operators so that Catalyst
plans the work and executors carry it out.

Layout:

* ``functions``  column expressions (JSON fields, numeric and date parsing)
* ``sources``    landing-table schema, table reads and writes, API paging
* ``operators``  DataFrame -> DataFrame building blocks (decode, latest row,
                 upsert, gaps, quality checks, fetch-log analysis, analytics)
* ``plans``      the weather models and jobs composed from the operators
* ``streaming``  Structured Streaming versions of landing and upserts
"""

__version__ = "0.1.0"
