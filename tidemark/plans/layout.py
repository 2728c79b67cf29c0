"""Where a pipeline keeps its tables, and their schemas.

A :class:`Lakehouse` is one root directory on a shared file system with the
raw log, ledger, quarantine, write history and Gold beneath it.  Jobs take a
``Lakehouse`` rather than fixed paths, so one deployment can run several.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tidemark.ledger import TRANSACTIONS
from tidemark.operators.changes import conformed_schema, raw_log_schema
from tidemark.sources.layered import LayeredTable
from tidemark.sources.tables import AppendedTable, VersionedTable
from tidemark.spec import ChangeTableSpec

LEDGER_SCHEMA = conformed_schema(TRANSACTIONS)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("settled_count", T.LongType()),
        T.StructField("refunded_count", T.LongType()),
        T.StructField("total_settled_volume", T.DoubleType()),
        T.StructField("total_refunded_volume", T.DoubleType()),
        T.StructField("net_revenue", T.DoubleType()),
    ]
)

SUMMARY_CHANGES_SCHEMA = T.StructType(
    [
        *SUMMARY_SCHEMA.fields[:6],
        T.StructField("_settled", T.DecimalType(28, 2)),
        T.StructField("_refunded", T.DecimalType(28, 2)),
        T.StructField("changed_on", T.DateType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("merchants", T.BinaryType()),
        T.StructField("amounts", T.BinaryType()),
    ]
)

LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("changes", T.LongType()),
        *[T.StructField(f"first_{event}_at", T.TimestampType()) for event in ("seen", "pending", "settled", "refunded", "deleted")],
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operationMetrics", T.MapType(T.StringType(), T.StringType())),
    ]
)

ERASED = "erased"

GOLD_SOURCE_SCHEMA = T.StructType([T.StructField("ledger_version", T.LongType())])


@dataclass(frozen=True)
class Lakehouse:
    """Table locations of one captured table under a root directory.

    Several specifications can share a root: each has its own raw log,
    ledger, quarantine, history and checkpoints.
    """

    root: str
    spec: ChangeTableSpec = TRANSACTIONS

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_log_schema(self) -> T.StructType:
        return raw_log_schema(self.spec)

    @property
    def ledger_schema(self) -> T.StructType:
        return conformed_schema(self.spec)

    @property
    def quarantine_schema(self) -> T.StructType:
        reason, at = T.StructField("rejection_reason", T.StringType()), T.StructField("quarantined_at", T.TimestampType())
        return T.StructType([*self.ledger_schema.fields, reason, at])

    @property
    def has_daily_summary(self) -> bool:
        """Only transactions are summed up per merchant and day."""
        return self.spec.name == TRANSACTIONS.name

    @property
    def raw_log(self) -> str:
        return self._p(f"bronze/{self.spec.name}")

    @property
    def raw_log_checkpoint(self) -> str:
        return self._p(f"_checkpoints/bronze_{self.spec.name}")

    @property
    def refresh_checkpoint(self) -> str:
        return self._p(f"_checkpoints/refresh_{self.spec.name}")

    @property
    def quarantine(self) -> str:
        return self._p(f"quarantine/{self.spec.name}")

    @property
    def history(self) -> str:
        return self._p(f"history/{self.spec.name}")

    @property
    def raw_log_table(self) -> AppendedTable:
        """The raw log; ``erased`` is only set where a rewrite has taken contents out."""
        erased = T.StructField(ERASED, T.BooleanType())
        return AppendedTable(self.raw_log, T.StructType([*self.raw_log_schema.fields, erased]), ("ingest_date",))

    @property
    def quarantine_table(self) -> AppendedTable:
        return AppendedTable(self.quarantine, self.quarantine_schema)

    @property
    def ledger(self) -> LayeredTable:
        name = self.spec.name
        return LayeredTable(self._p(f"silver/{name}"), self.ledger_schema, self.spec.key, self._p(f"changes/{name}"))

    @property
    def daily_batches(self) -> VersionedTable:
        """Each day's newest valid change per key, stored by day until it is merged."""
        day = T.StructField("batch_day", T.DateType())
        return VersionedTable(self._p(f"batches/{self.spec.name}"), T.StructType([*self.ledger_schema.fields, day]))

    @property
    def gold_source(self) -> VersionedTable:
        """The ledger version that Gold was last built from."""
        return VersionedTable(self._p("_checkpoints/gold_source"), GOLD_SOURCE_SCHEMA)

    @property
    def gold(self) -> VersionedTable:
        return VersionedTable(self._p("gold/merchant_daily_summary"), SUMMARY_SCHEMA)

    @property
    def gold_changes(self) -> VersionedTable:
        """What each ledger version, by number, added to the daily summary."""
        return VersionedTable(self._p("gold/merchant_daily_changes"), SUMMARY_CHANGES_SCHEMA)

    @property
    def gold_totals(self) -> VersionedTable:
        """Those changes added up to a ledger version."""
        return VersionedTable(self._p("gold/merchant_daily_totals"), SUMMARY_CHANGES_SCHEMA)

    @property
    def lifecycles(self) -> AppendedTable:
        """States of each transaction, of which the one with the most changes is current."""
        return AppendedTable(self._p("silver/transaction_lifecycles"), LIFECYCLE_SCHEMA)

    @property
    def lifecycles_checkpoint(self) -> str:
        return self._p("_checkpoints/transaction_lifecycles")

    @property
    def daily_sales(self) -> VersionedTable:
        """Sketches of each date's sale amounts and merchants, per currency."""
        return VersionedTable(self._p("gold/daily_sales"), SALES_SCHEMA)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session (one machine, as in tests) without the setting
    gets a fresh folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def scratch_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A fresh lakehouse under the session's checkpoint folder."""
    return Lakehouse(f"{checkpoint_root(spark).rstrip('/')}/tidemark/{label}-{uuid.uuid4().hex[:12]}")
