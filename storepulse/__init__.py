"""Store uptime reporting, bulk student records and city weather lookups on Apache Spark."""

__version__ = "0.1.0"
