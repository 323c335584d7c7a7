"""Data sources and sinks: table folders, the store, archives and relational databases."""
