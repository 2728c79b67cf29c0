"""The payments database as three change-table specifications.

``TRANSACTIONS`` drives the ledger, quarantine and daily summary.  The
merchant and account tables are folded into current state with the same
ordering rules but carry no quality rules of their own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import types as T

from tidemark.spec import ChangeTableSpec, Constraint, Rule, image_schema

S = T.StringType()

# Statuses a ledger row may hold; matched exactly (case and spaces count).
LEDGER_STATUSES = ("SETTLED", "PENDING", "REFUNDED")

TRANSACTIONS = ChangeTableSpec(
    name="transactions",
    topic="paycore.public.transactions",
    image=image_schema(
        ("transaction_id", S),
        ("merchant_id", S),
        ("amount", T.DoubleType()),
        ("currency", S),
        ("status", S),
        ("created_at", S),
        ("updated_at", S),
    ),
    key="transaction_id",
    money={"amount": T.DecimalType(18, 2)},
    timestamps=("created_at", "updated_at"),
    rules=(
        Rule("NULL_TRANSACTION_ID", "transaction_id IS NULL"),
        Rule("INVALID_AMOUNT", "amount IS NULL OR amount <= 0"),
        Rule(
            "INVALID_STATUS",
            "status NOT IN (" + ", ".join(f"'{s}'" for s in LEDGER_STATUSES) + ")",
        ),
    ),
    constraints=(
        Constraint("valid_amount", "amount > 0"),
        Constraint("valid_transaction_id", "transaction_id IS NOT NULL"),
    ),
)

# Optional rule: quarantine transactions without a merchant.  Not part of the
# default rules; add it with ``with_rules(TRANSACTIONS, NULL_MERCHANT_RULE)``.
NULL_MERCHANT_RULE = Rule("NULL_MERCHANT_ID", "merchant_id IS NULL")


def with_rules(spec: ChangeTableSpec, *rules: Rule) -> ChangeTableSpec:
    """The spec with more rules checked after its own, in order."""
    return replace(spec, rules=spec.rules + tuple(rules))


def with_added_fields(spec: ChangeTableSpec, *fields: T.StructField) -> ChangeTableSpec:
    """The spec with fields that the source has since added to its rows; those it knows already stay as they are."""
    new = [f for f in fields if f.name not in spec.fields]
    return replace(spec, image=T.StructType([*spec.image.fields, *new]), added=(*spec.added, *(f.name for f in new)))


MERCHANTS = ChangeTableSpec(
    name="merchants",
    topic="paycore.public.merchants",
    image=image_schema(
        ("merchant_id", S),
        ("name", S),
        ("fee_percentage", T.DoubleType()),
        ("status", S),
        ("created_at", S),
        ("updated_at", S),
    ),
    key="merchant_id",
    money={"fee_percentage": T.DecimalType(5, 4)},
    timestamps=("created_at", "updated_at"),
)

ACCOUNTS = ChangeTableSpec(
    name="accounts",
    topic="paycore.public.accounts",
    image=image_schema(
        ("account_id", S),
        ("merchant_id", S),
        ("currency", S),
        ("created_at", S),
    ),
    key="account_id",
    timestamps=("created_at",),
)

# Column order of the transaction ledger (and of every conformed change).
LEDGER_COLUMNS = (
    "cdc_operation",
    "source_ts_ms",
    "transaction_id",
    "merchant_id",
    "amount",
    "currency",
    "status",
    "created_at",
    "updated_at",
    "is_deleted",
    "ingested_at",
    "source_partition",
    "source_offset",
)

# Keys and measures of the daily merchant summary.
SUMMARY_KEYS = ("merchant_id", "transaction_date", "currency")
SETTLED, REFUNDED = "SETTLED", "REFUNDED"
