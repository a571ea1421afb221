"""Sources and sinks: declared-schema tables, topics and row-keyed archives."""
