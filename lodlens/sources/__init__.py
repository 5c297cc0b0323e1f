"""Sources and sinks: tables, N-Triples text, dump files and writers."""
