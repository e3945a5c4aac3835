"""Writers: tables, topics, key-value stores, search indexes, JDBC and per-task writers."""
