"""Sources: topics, landed files, keyed tables and object listings."""
