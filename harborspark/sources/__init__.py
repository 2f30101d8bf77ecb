"""Data sources and sinks: files, the table store, the broker, databases and the SQL catalog."""
