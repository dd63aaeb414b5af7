"""eventide: event-time analytics on click streams with Spark DataFrames.

The package is a set of plain functions that take and return DataFrames, so
they compose with ``DataFrame.transform`` and run unchanged on a laptop or a
cluster.  Sub-packages:

* ``functions``  -- column expressions: window bounds, parsing, rendering, tokens
* ``sources``    -- tables, text folders, topics, generators and literal rows
* ``operators``  -- projections, routing, windows, metrics, running scans,
                    watermarks and lateness, joins, user callbacks
* ``sinks``      -- text, JDBC, key-value and search-index payloads and writers
* ``streaming``  -- Structured Streaming forms of the operators
* ``plans``      -- end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
