"""Sources and sinks: typed tables, the raw text feed, and result writers."""
