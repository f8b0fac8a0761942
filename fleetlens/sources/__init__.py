"""Sources and sinks: typed scans of exported tables and durable writes."""

from fleetlens.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
