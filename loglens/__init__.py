"""loglens: security and operations analytics on machine logs, on Spark.

Raw SSH, Linux syslog and HDFS lines become typed event tables; events are
tagged with a level, a suspicion flag, an attack type and the address or
block they concern; events roll up into a risk mart and per-block activity,
which MLlib k-means groups into severity tiers that are scored against
known block labels.
"""

__version__ = "0.1.0"
