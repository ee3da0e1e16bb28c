"""Writers: compaction and partitions, keyed and versioned tables, JDBC."""
