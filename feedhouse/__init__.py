"""Build and analyse a Spark data warehouse from the crawled feeds of two restaurant platforms."""

__version__ = "0.1.0"
