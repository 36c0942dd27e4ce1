"""Sources and sinks: raw tables, landed feed documents, keyed stores and exports."""
