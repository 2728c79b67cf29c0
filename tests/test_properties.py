"""Random change feeds against a brute-force fold of the same rules.

The feeds are made up for the test: a handful of keys with random
operations, capture times (some missing), amounts on rounding edges and
statuses of every kind.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feed import change, records_df
from tidemark.operators.summary import daily_summary
from tidemark.plans.changefeed import ledger_of, tagged_changes

KEYS = ["k0", "k1", "k2", "k3", None]
OPS = ["c", "u", "d", "r"]
AMOUNTS = [-1.0, 0.0, 0.004, 0.005, 1.005, 2.675, 10.0, 1e17]
STATUSES = ["SETTLED", "PENDING", "REFUNDED", "FAILED", "settled", None]

changes = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.sampled_from(OPS),
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from(AMOUNTS),
        st.sampled_from(STATUSES),
        st.booleans(),
    ),
    min_size=1,
    max_size=14,
)


def money(x: float) -> Decimal | None:
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(d) >= Decimal("1e16") else d


def reason(key, amount, status):
    if key is None:
        return "NULL_TRANSACTION_ID"
    if amount is None or amount <= 0:
        return "INVALID_AMOUNT"
    if status is not None and status not in ("SETTLED", "PENDING", "REFUNDED"):
        return "INVALID_STATUS"
    return None


def brute_force_ledger(feed):
    best = {}
    for offset, (key, op, ts, amount, status, _) in enumerate(feed, start=1):
        a = money(amount)
        if reason(key, a, status) is not None:
            continue
        order = (ts is not None, ts or 0, offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, (op, ts, a, status, op == "d", offset))
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=changes)
def test_ledger_equals_brute_force_fold(spark, feed):
    rows = [change(i, op, ts, key, amount, status, wrapped=w)
            for i, (key, op, ts, amount, status, w) in enumerate(feed, start=1)]
    df = records_df(spark, rows)
    ledger = ledger_of(df)
    got = {
        r["transaction_id"]: (r["cdc_operation"], r["source_ts_ms"], r["amount"], r["status"], r["is_deleted"],
                              r["source_offset"])
        for r in ledger.collect()
    }
    assert got == brute_force_ledger(feed)

    tagged = tagged_changes(df)
    assert tagged.count() == len(feed)
    assert tagged.filter(F.col("rejection_reason").isNull()).count() + tagged.filter(
        F.col("rejection_reason").isNotNull()).count() == len(feed)

    live = sum(1 for v in got.values() if not v[4])
    total = daily_summary(ledger).agg(F.coalesce(F.sum("total_transactions"), F.lit(0))).first()[0]
    assert total == live
