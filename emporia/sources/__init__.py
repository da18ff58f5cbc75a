"""Sources and sinks: landing files, bronze ingestion, catalog tables and the clickstream generator."""
