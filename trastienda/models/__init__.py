"""Models trained on orders, sales and roles using Spark ML and DataFrame aggregations."""
