"""Sources and sinks: input tables, directory trees, interchange files, and persisted tables and models."""
