"""Marketing attribution on Spark: from raw web events and ad spend to channel metrics."""

__version__ = "0.1.0"
