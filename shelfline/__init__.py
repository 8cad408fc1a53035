"""shelfline: a Spark engine that turns captured retail pages into product-catalog tables."""

__version__ = "0.1.0"
