"""tidemark: change-data-capture analytics on Spark.

Turns the change log of a database table, as a message broker delivers it,
into an append-only raw log, a validated current-state ledger with soft
deletes, a quarantine of rejected changes, and daily summaries, with audits
and table upkeep alongside.  Operators are ``DataFrame -> DataFrame``
functions shared by batch and Structured Streaming jobs.
"""

__version__ = "0.1.0"
