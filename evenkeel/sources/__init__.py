"""Sources and sinks: catalog tables, sheet and profile files, scratch space and stored tables."""
