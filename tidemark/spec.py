"""Table specifications that drive the change-capture operators.

A :class:`ChangeTableSpec` says everything the generic operators need to know
about one captured source table: the broker topic, the fields of a row image
as the capture delivers them, the key, which fields are money or timestamps,
the ordered data-quality rules and the write constraints of the ledger built
from it.  The operators never name a column of a particular table; the
payments tables in :mod:`tidemark.ledger` are simply three specifications.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """A data-quality rule: ``reason`` is recorded when ``fails`` is true.

    ``fails`` is a Spark SQL boolean expression over conformed columns.  A
    NULL result counts as passing, which is how SQL ``NOT IN`` treats a NULL
    status.
    """

    reason: str
    fails: str


@dataclass(frozen=True)
class Constraint:
    """A write constraint: every row written must make ``holds`` true."""

    name: str
    holds: str


@dataclass(frozen=True)
class ChangeTableSpec:
    """How one captured table is parsed, conformed, validated and keyed."""

    name: str
    topic: str
    image: T.StructType
    key: str
    money: dict[str, T.DecimalType] = field(default_factory=dict)
    timestamps: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    constraints: tuple[Constraint, ...] = ()
    #: Image fields that the source added after the table was first kept.  They
    #: come last in its rows, and NULL in the newest image is their value.
    added: tuple[str, ...] = ()

    @property
    def fields(self) -> list[str]:
        return [f.name for f in self.image.fields]

    def conformed_type(self, name: str) -> T.DataType:
        if name in self.money:
            return self.money[name]
        if name in self.timestamps:
            return T.TimestampType()
        return self.image[name].dataType


def image_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """Builds a row-image schema in which every field is nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
