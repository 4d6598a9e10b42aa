"""Sources and sinks: data folders, landed files, catalog tables and scratch space."""
