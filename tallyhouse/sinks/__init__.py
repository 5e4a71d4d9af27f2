"""Output sinks: Parquet tables, a message broker and a serving database."""
