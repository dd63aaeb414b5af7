"""Structured Streaming forms of the operators.

Order-free operators (filters, routes, window aggregates, joins) run as they
are on a streaming DataFrame.  Operators that depend on arrival order keep
their state in Spark's checkpointed state store (``applyInPandasWithState``)
or in tables committed per micro-batch (``foreachBatch``).
"""
