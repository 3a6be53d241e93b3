"""eventide: event-log and stream analytics as plain PySpark DataFrame functions.

Every job is a function that takes DataFrames (or a SparkSession and a folder of
Parquet tables) and returns a DataFrame, so jobs chain with ``df.transform`` and
run unchanged from a laptop to a large cluster. Order-sensitive jobs take the
order explicitly, because Spark rows have no arrival order of their own.

Sub-packages:

* ``sources``    typed readers for the event tables, text, CSV, message logs, catalogs
* ``functions``  column expressions: tokenising, strict parsing, epoch time, user functions
* ``operators``  running aggregates, windows, lateness, alerts, joins, sequence patterns
* ``plans``      the named jobs over the event tables
* ``streaming``  Structured Streaming forms (resumable counts, message-log readers)
* ``sinks``      file, SQL, key-value, search-index, topic and custom writers
"""

__version__ = "0.1.0"
