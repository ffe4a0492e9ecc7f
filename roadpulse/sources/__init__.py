"""Data sources and sinks: the input dataset, stored tables and message feeds."""
