"""Sources and sinks: typed table reads, tab-separated files and JSON exports."""
