"""Writers: text outputs, day-partitioned tables and the versioned session table."""
