"""Change-driven record synchronisation on Spark.

The package keeps a target reporting system in step with a research catalogue:
it compacts a change feed to the last event per record, normalises the nested
records it points at, enriches them with dimensions and resolved identities,
and shapes them into templated exports and reconciliation metrics.  Every
step is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
