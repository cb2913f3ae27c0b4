"""Data sources and sinks: input tables, the link list, the traffic service, topics, directories and databases."""
