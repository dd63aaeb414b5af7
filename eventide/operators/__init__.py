"""DataFrame -> DataFrame operators for tables (and, where order-free, streams)."""
