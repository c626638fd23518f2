"""rillet: keyed batch and stream analytics as composable PySpark DataFrame functions.

Every public operator is a plain ``DataFrame -> DataFrame`` function (or a function that starts a
streaming query), so jobs compose with ``df.transform``.  Keys, values, the ordering columns and
the time column are always arguments; nothing is tied to one record type.

Sub-packages:

* ``functions``  column expressions: tokenizing, record parsing, record formatting, user functions.
* ``sources``    reading tables, text files, message-queue records and generated records.
* ``operators``  projections, routing, keyed running aggregates, windows, lateness, emission rules.
* ``sinks``      delivery to files, message topics, key-value hashes, search indexes, SQL tables.
* ``streaming``  Structured Streaming forms of the stateful operators.
* ``plans``      the end-to-end jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
