"""Table readers with declared schemas, stream sources, sinks and storage."""
