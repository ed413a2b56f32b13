"""Table schemas, readers, parsers and sinks."""
