"""Sources and sinks: CSV deliveries, keyed tables, message topics, saved models and scratch space."""
