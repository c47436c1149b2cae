"""profilekit: Spark DataFrame operators for turning raw operational tables into clean,
denormalised profile tables, and the fleet vehicle-profile jobs built from them.

Sub-packages:

* ``sources``   - declared schemas and readers for Parquet snapshots and JDBC tables.
* ``functions`` - Column-to-Column cleaning functions (nulls, names, epochs, JSON, codes).
* ``operators`` - DataFrame-to-DataFrame operators (joins, latest row per key, quality reports).
* ``plans``     - the vehicle-profile jobs composed from those operators, and publishing.
* ``streaming`` - Structured Streaming versions of the settings-history jobs.
"""

__version__ = "0.1.0"
