"""Sources and sinks: landed tables, landing-line typing, the table store, JDBC."""
