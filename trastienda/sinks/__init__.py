"""Output sinks: text reports, date-partitioned tables and incrementally merged tables."""
