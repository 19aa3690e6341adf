"""Sources and sinks: line tables and raw text files, topics, stored tables."""
