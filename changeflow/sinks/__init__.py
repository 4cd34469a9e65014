"""Writers: JDBC appends and upserts, the live key-value writer, topic publishing, day-partitioned and versioned tables."""
