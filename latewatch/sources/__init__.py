"""Sources and sinks: landed tables, the message topic, feed files, the warehouse."""
