"""Sources and sinks: topic records, tables and the feedback store."""
