SELECT * EXCLUDE (fetched_at) FROM flat_orders
