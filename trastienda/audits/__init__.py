"""Reports on recorded checks and listings of storage buckets. Nothing here accesses a bucket."""
