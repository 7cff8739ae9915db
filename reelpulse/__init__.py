"""reelpulse: batch and streaming analytics for a video viewing service, on Spark.

The library turns three raw inputs (a view log, a title catalogue and user
profiles) into cleaned tables, five reporting tables and the engagement,
content, activity and regional metrics built on them. Every operator is a
lazy ``DataFrame -> DataFrame`` transformation of Spark built-ins, so the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
