"""Sources and sinks: landed feeds, raw documents, CSV staging, table replacement."""
