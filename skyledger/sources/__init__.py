"""Data sources and sinks: landed files, topics, the table store, CSV and JDBC."""
