"""Sources and sinks: tables, change topics, spool files."""
