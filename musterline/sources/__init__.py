"""Data sources and sinks: table folders, warehouses, scratch storage and downstream services."""
