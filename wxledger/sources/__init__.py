"""Sources and sinks: given tables, station CSV files, fetching and writing."""
