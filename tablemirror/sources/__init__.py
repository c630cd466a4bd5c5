"""Sources and sinks: declared schemas, validated reads, the replica store, JDBC extraction."""
