"""Account activity and order-book analytics for a currency exchange, on PySpark."""

__version__ = "0.1.0"
