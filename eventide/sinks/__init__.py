"""Writers for files, SQL tables, key-value stores, search indexes, topics and custom per-task clients."""
