"""Sources and sinks: table readers, CSV landing, file inventory and checksums."""
