"""Sources and sinks: tables, the store, text files, landed pages and publisher websites."""
