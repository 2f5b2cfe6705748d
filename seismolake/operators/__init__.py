"""DataFrame-to-DataFrame operators: flattening, latest revision per key, upsert, alarms."""
