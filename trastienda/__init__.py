"""Spark jobs for a retail group's back office: orders, sales, directory roles, storage audits."""

__version__ = "0.1.0"
