"""Sources and sinks: text files and topic records."""
