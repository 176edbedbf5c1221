"""paylake: card-payment analytics on Spark.

Subpackages: ``sources`` (readers and declared schemas), ``functions``
(column rules and exact money arithmetic), ``operators`` (the transforms and
reports), ``plans`` (table-writing jobs and the query entry points) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
