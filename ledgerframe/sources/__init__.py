"""Sources and sinks: chain tables, the response log, snapshot tables and CSV."""
