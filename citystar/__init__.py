"""citystar: a PySpark library that builds and maintains a city-centred star-schema warehouse.

Raw inputs (city demographics, monthly station temperatures, airport codes, entry-port and
other code lists, and daily arrival records) are decoded with built-in Spark expressions,
conformed to one shared city dimension, loaded into partitioned Parquet fact tables,
checked by quality gates and analysed with DataFrame queries.

Sub-packages:

* ``sources``   - declared schemas, raw readers and the stored warehouse layout.
* ``functions`` - column-level decoders (coordinates, codes, dates, keys).
* ``operators`` - DataFrame-to-DataFrame building blocks (ids, corrections, checks, graphs).
* ``plans``     - the table builders and analytical queries.
* ``streaming`` - restartable incremental loads over landed day folders.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
