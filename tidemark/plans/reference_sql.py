"""Reference SQL (DuckDB dialect) stating what each query returns.

These are independent restatements of the queries over the landed tables,
registered as views named ``change_messages``, ``merchants`` and
``accounts``.  The test suite runs them in DuckDB and compares the rows with
the Spark results; columns whose value depends on when a job ran (arrival
and quarantine times) are NULL here and left out of comparisons.
"""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.functions.conversions import ISO_INSTANT_PATTERN
from tidemark.ledger import ACCOUNTS, LEDGER_STATUSES, MERCHANTS, TRANSACTIONS
from tidemark.spec import ChangeTableSpec

OPEN_COLUMNS = ("ingested_at", "quarantined_at", "ingest_date", "timestamp")

_ISO = ISO_INSTANT_PATTERN.strip("^$")


def _utc_date_of_micros(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({expr}) / 86400000000.0) AS INTEGER))"


def _utc_date_of_millis(expr: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({expr} / 86400000.0) AS INTEGER))"


def _member(json_expr: str, path: str, dtype: T.DataType) -> str:
    """A JSON member of the declared type, else NULL (a wrong JSON type is NULL)."""
    t = f"json_type({json_expr}, '{path}')"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract({json_expr}, '{path}') AS DOUBLE) END"
    if isinstance(dtype, T.LongType):
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract({json_expr}, '{path}') AS BIGINT) END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


def _conformed_field(spec: ChangeTableSpec, name: str) -> str:
    v = f"coalesce(a_{name}, b_{name})"
    if name in spec.money:
        d = spec.money[name]
        return f"TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL({d.precision},{d.scale})) AS {name}"
    if name in spec.timestamps:
        return f"CASE WHEN regexp_full_match({v}, '{_ISO}') THEN TRY_CAST({v} AS TIMESTAMPTZ) END AS {name}"
    return f"{v} AS {name}"


def changes_ctes(spec: ChangeTableSpec, prefix: str = "") -> str:
    """CTEs ``records`` → ``envelopes`` → ``fields`` → ``conformed`` for one topic.

    ``prefix`` is put before each CTE name so two topics can share a query.
    """
    p_ = prefix
    image_cols = ",\n    ".join(
        f"{_member('e', f'$.{side}.{f.name}', f.dataType)} AS {p}_{f.name}"
        for side, p in (("after", "a"), ("before", "b"))
        for f in spec.image.fields
    )
    conformed_cols = ",\n    ".join(_conformed_field(spec, n) for n in spec.fields)
    return f"""{p_}records AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp"
  FROM change_messages WHERE topic = '{spec.topic}'
),
{p_}envelopes AS (
  SELECT *,
    CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN
      CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END
    END AS e
  FROM (SELECT *, try(decode(value)) AS v FROM {p_}records)
),
{p_}fields AS (
  SELECT "partition", "offset", "timestamp",
    {_member('e', '$.op', T.StringType())} AS op,
    {_member('e', '$.ts_ms', T.LongType())} AS ts_ms,
    {image_cols}
  FROM {p_}envelopes
),
{p_}conformed AS (
  SELECT op AS cdc_operation, ts_ms AS source_ts_ms,
    {conformed_cols},
    coalesce(op = 'd', false) AS is_deleted,
    CAST(NULL AS TIMESTAMPTZ) AS ingested_at,
    "partition" AS source_partition, "offset" AS source_offset
  FROM {p_}fields
)"""


_STATUSES = ", ".join(f"'{s}'" for s in LEDGER_STATUSES)
LEDGER_COLS = (
    "cdc_operation, source_ts_ms, transaction_id, merchant_id, amount, currency, status, "
    "created_at, updated_at, is_deleted, ingested_at, source_partition, source_offset"
)
_NEWEST = "ORDER BY source_ts_ms DESC NULLS LAST, source_offset DESC, source_partition DESC"

_TRANSACTION_CTES = f"""{changes_ctes(TRANSACTIONS)},
tagged AS (
  SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'NULL_TRANSACTION_ID'
         WHEN amount IS NULL OR amount <= 0 THEN 'INVALID_AMOUNT'
         WHEN status IS NOT NULL AND status NOT IN ({_STATUSES}) THEN 'INVALID_STATUS'
    END AS rejection_reason
  FROM conformed
),
ledger AS (
  SELECT {LEDGER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id {_NEWEST}) AS rn
    FROM tagged WHERE rejection_reason IS NULL
  ) WHERE rn = 1
),
live AS (SELECT * FROM ledger WHERE is_deleted IS DISTINCT FROM true),
gold AS (
  SELECT merchant_id, transaction_date, currency,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(count_if(status = 'SETTLED') AS BIGINT) AS settled_count,
    CAST(count_if(status = 'REFUNDED') AS BIGINT) AS refunded_count,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS DOUBLE) AS total_settled_volume,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS DOUBLE) AS total_refunded_volume,
    CAST(coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0)
         - coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS DOUBLE) AS net_revenue
  FROM (SELECT *, {_utc_date_of_micros('created_at')} AS transaction_date FROM live)
  GROUP BY merchant_id, transaction_date, currency
)
"""

TRANSACTION_LAYERS = f"WITH {_TRANSACTION_CTES}"

CONFORMED_CHANGES_SQL = TRANSACTION_LAYERS + f"SELECT {LEDGER_COLS} FROM conformed"

CHANGE_REJECTIONS_SQL = TRANSACTION_LAYERS + f"SELECT {LEDGER_COLS}, rejection_reason FROM tagged"

LEDGER_SQL = TRANSACTION_LAYERS + "SELECT * FROM ledger"

LIVE_LEDGER_SQL = TRANSACTION_LAYERS + "SELECT * FROM live"

TOMBSTONES_SQL = TRANSACTION_LAYERS + "SELECT * FROM ledger WHERE is_deleted"

LEDGER_PREVIEW_SQL = TRANSACTION_LAYERS + "SELECT * FROM ledger ORDER BY transaction_id LIMIT 20"

DAILY_SUMMARY_SQL = TRANSACTION_LAYERS + "SELECT * FROM gold"

DAILY_SUMMARY_SLICE_SQL = (
    TRANSACTION_LAYERS + "SELECT * FROM gold WHERE transaction_date BETWEEN DATE '2026-04-10' AND DATE '2026-04-16'"
)

QUARANTINE_SQL = TRANSACTION_LAYERS + (
    f"SELECT {LEDGER_COLS}, rejection_reason, CAST(NULL AS TIMESTAMPTZ) AS quarantined_at "
    "FROM tagged WHERE rejection_reason IS NOT NULL"
)

CONSTRAINT_VIOLATIONS_SQL = TRANSACTION_LAYERS + """SELECT 'valid_amount' AS constraint_name,
  CAST(count_if(NOT coalesce(amount > 0, false)) AS BIGINT) AS violations FROM conformed
UNION ALL
SELECT 'valid_transaction_id', CAST(count_if(transaction_id IS NULL) AS BIGINT) FROM conformed"""

REJECTIONS_BY_DAY_SQL = TRANSACTION_LAYERS + f"""SELECT {_utc_date_of_millis('source_ts_ms')} AS capture_date,
  rejection_reason, CAST(count(*) AS BIGINT) AS rejected
FROM tagged WHERE rejection_reason IS NOT NULL
GROUP BY capture_date, rejection_reason"""

TIMESTAMP_TIES_SQL = TRANSACTION_LAYERS + """SELECT transaction_id, source_ts_ms,
  CAST(count(*) AS BIGINT) AS changes, max(source_offset) AS winner_offset
FROM tagged
WHERE rejection_reason IS NULL AND transaction_id IS NOT NULL AND source_ts_ms IS NOT NULL
GROUP BY transaction_id, source_ts_ms HAVING count(*) >= 2"""

LATE_CHANGES_SQL = TRANSACTION_LAYERS + """SELECT transaction_id, source_offset, source_ts_ms, cdc_operation, newer_ts_ms
FROM (
  SELECT *, max(source_ts_ms) OVER (PARTITION BY transaction_id ORDER BY source_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_ts_ms
  FROM tagged WHERE rejection_reason IS NULL AND transaction_id IS NOT NULL
)
WHERE newer_ts_ms IS NOT NULL AND (source_ts_ms IS NULL OR newer_ts_ms > source_ts_ms)"""

STALE_LEDGER_ROWS_SQL = TRANSACTION_LAYERS + """SELECT transaction_id, ledger_ts_ms, ledger_offset,
  rejected_ts_ms, rejected_offset, rejection_reason
FROM (
  SELECT l.transaction_id, l.source_ts_ms AS ledger_ts_ms, l.source_offset AS ledger_offset,
    r.source_ts_ms AS rejected_ts_ms, r.source_offset AS rejected_offset, r.rejection_reason,
    row_number() OVER (PARTITION BY l.transaction_id
                       ORDER BY r.source_ts_ms DESC NULLS LAST, r.source_offset DESC) AS rn
  FROM ledger l JOIN tagged r ON r.transaction_id = l.transaction_id
  WHERE r.rejection_reason IS NOT NULL
    AND ((r.source_ts_ms IS NOT NULL AND (l.source_ts_ms IS NULL OR r.source_ts_ms > l.source_ts_ms))
         OR (r.source_ts_ms IS NOT DISTINCT FROM l.source_ts_ms AND r.source_offset > l.source_offset))
) WHERE rn = 1"""

REFRESH_METRICS_SQL = TRANSACTION_LAYERS + """SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM tagged) AS raw_records,
  (SELECT CAST(count_if(rejection_reason IS NULL) AS BIGINT) FROM tagged) AS valid_changes,
  (SELECT CAST(count_if(rejection_reason = 'NULL_TRANSACTION_ID') AS BIGINT) FROM tagged) AS null_transaction_id,
  (SELECT CAST(count_if(rejection_reason = 'INVALID_AMOUNT') AS BIGINT) FROM tagged) AS invalid_amount,
  (SELECT CAST(count_if(rejection_reason = 'INVALID_STATUS') AS BIGINT) FROM tagged) AS invalid_status,
  (SELECT CAST(count(*) AS BIGINT) FROM ledger) AS ledger_rows,
  (SELECT CAST(count_if(is_deleted) AS BIGINT) FROM ledger) AS deleted_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM gold) AS gold_rows,
  (SELECT CAST(coalesce(sum(total_transactions), 0) AS BIGINT) FROM gold) AS gold_transactions,
  (SELECT CAST(coalesce(sum(CASE WHEN status = 'SETTLED' THEN amount WHEN status = 'REFUNDED' THEN -amount END), 0)
          AS DOUBLE) FROM live) AS net_revenue"""

BRONZE_INSPECT_SQL = f"""WITH {changes_ctes(TRANSACTIONS)}
SELECT op AS cdc_operation, a_transaction_id AS transaction_id, a_amount AS amount, a_status AS status,
  CAST(NULL AS DATE) AS ingest_date
FROM fields"""

def _image_struct(spec: ChangeTableSpec, side: str, prefix: str) -> str:
    fields = ", ".join(f"{f} := {prefix}_{f}" for f in spec.fields)
    return f"CASE WHEN json_type(e, '$.{side}') = 'OBJECT' THEN struct_pack({fields}) END"


RAW_LOG_SQL = f"""WITH {changes_ctes(TRANSACTIONS)}
SELECT try(decode(r.key)) AS kafka_key, op AS cdc_operation, ts_ms AS source_ts_ms,
  {_image_struct(TRANSACTIONS, 'before', 'b')} AS before_image,
  {_image_struct(TRANSACTIONS, 'after', 'a')} AS after_image,
  try(decode(r.value)) AS raw_json,
  CAST(NULL AS TIMESTAMPTZ) AS ingested_at, CAST(NULL AS DATE) AS ingest_date,
  f."partition" AS source_partition, f."offset" AS source_offset
FROM fields f JOIN envelopes r USING ("partition", "offset")"""

_RECORD_SHAPES = """all_records AS (
  SELECT *, try(decode(value)) AS v
  FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM change_messages)
),
shaped AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') = 'OBJECT' THEN 'wrapped'
         WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.payload') IS NULL
              AND json_type(v, '$.op') IS NOT NULL THEN 'bare'
         ELSE 'malformed' END AS shape
  FROM all_records
)"""

ENVELOPE_SHAPES_SQL = f"""WITH {_RECORD_SHAPES}
SELECT topic, shape, CAST(count(*) AS BIGINT) AS records FROM shaped GROUP BY topic, shape"""

OPERATION_COUNTS_SQL = f"""WITH {_RECORD_SHAPES},
envs AS (
  SELECT topic, CASE WHEN shape = 'wrapped' THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END AS e
  FROM shaped WHERE shape IN ('wrapped', 'bare')
)
SELECT topic,
  CASE WHEN json_type(e, '$.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN {_utc_date_of_millis("floor(CAST(json_extract(e, '$.ts_ms') AS DOUBLE))")} END AS capture_date,
  CASE WHEN json_type(e, '$.op') = 'VARCHAR' THEN json_extract_string(e, '$.op') END AS operation,
  CAST(count(*) AS BIGINT) AS changes
FROM envs GROUP BY ALL"""

REDELIVERIES_SQL = """SELECT topic, try(decode(key)) AS kafka_key, sha256(value) AS value_sha256,
  CAST(count(*) AS BIGINT) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM change_messages
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY topic, key, value HAVING count(*) >= 2"""


def _state_sql(spec: ChangeTableSpec) -> str:
    cols = ", ".join(spec.fields)
    return f"""WITH {changes_ctes(spec)}
SELECT {cols}, is_deleted, source_ts_ms, source_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY {spec.key} {_NEWEST}) AS rn
  FROM conformed WHERE {spec.key} IS NOT NULL
) WHERE rn = 1"""


MERCHANT_STATE_SQL = _state_sql(MERCHANTS)

ACCOUNT_STATE_SQL = _state_sql(ACCOUNTS)

ORPHAN_TRANSACTIONS_SQL = TRANSACTION_LAYERS + """SELECT * FROM live
WHERE merchant_id IS NOT NULL
  AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)"""


def _not_null_rows(table: str, source: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}', 'not_null_{c}', CAST(count_if({c} IS NULL) AS BIGINT) FROM {source}" for c in cols
    )


SOURCE_AUDIT_SQL = TRANSACTION_LAYERS + f"""SELECT 'merchants' AS table_name, 'duplicate_key' AS constraint_name,
  CAST((SELECT count(*) FROM (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL
                              GROUP BY merchant_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
{_not_null_rows('merchants', 'merchants', ['name', 'fee_percentage', 'status', 'created_at', 'updated_at'])}
UNION ALL
SELECT 'merchants', 'fee_non_negative', CAST(count_if(fee_percentage < 0) AS BIGINT) FROM merchants
UNION ALL
SELECT 'accounts', 'duplicate_key',
  CAST((SELECT count(*) FROM (SELECT account_id FROM accounts WHERE account_id IS NOT NULL
                              GROUP BY account_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL
{_not_null_rows('accounts', 'accounts', ['merchant_id', 'currency', 'created_at'])}
UNION ALL
SELECT 'accounts', 'merchant_exists', CAST(count(*) AS BIGINT) FROM accounts
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
UNION ALL
{_not_null_rows('transactions', 'live', ['merchant_id', 'currency', 'status', 'created_at', 'updated_at'])}
UNION ALL
SELECT 'transactions', 'merchant_exists', CAST(count(*) AS BIGINT) FROM live
WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)"""

NO_STALE_FILES_SQL = "SELECT CAST(NULL AS VARCHAR) AS path, CAST(NULL AS BIGINT) AS length WHERE false"

QUARANTINE_RECOVERIES_SQL = TRANSACTION_LAYERS + """SELECT r.transaction_id, r.source_offset AS rejected_offset,
  r.source_ts_ms AS rejected_ts_ms, r.rejection_reason,
  l.source_offset AS recovered_by_offset, l.source_ts_ms AS recovered_by_ts_ms
FROM tagged r JOIN ledger l ON l.transaction_id = r.transaction_id
WHERE r.rejection_reason IS NOT NULL
  AND ((l.source_ts_ms IS NOT NULL AND (r.source_ts_ms IS NULL OR l.source_ts_ms > r.source_ts_ms))
       OR (l.source_ts_ms IS NOT DISTINCT FROM r.source_ts_ms AND l.source_offset > r.source_offset))"""

CAPTURE_LAG_SQL = f"""WITH {_RECORD_SHAPES},
lags AS (
  SELECT topic, "timestamp",
    CAST(floor(CAST(json_extract(CASE WHEN shape = 'wrapped' THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END,
                      '$.ts_ms') AS DOUBLE)) AS BIGINT) AS ts_ms
  FROM shaped
  WHERE shape IN ('wrapped', 'bare')
    AND json_type(CASE WHEN shape = 'wrapped' THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END,
                  '$.ts_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
)
SELECT topic, {_utc_date_of_micros('"timestamp"')} AS broker_date, CAST(count(*) AS BIGINT) AS changes,
  quantile_disc(epoch_ms("timestamp") - ts_ms, 0.5) AS lag_p50_ms,
  quantile_disc(epoch_ms("timestamp") - ts_ms, 0.95) AS lag_p95_ms,
  max(epoch_ms("timestamp") - ts_ms) AS lag_max_ms
FROM lags GROUP BY topic, broker_date"""

MERCHANT_FEE_REVENUE_SQL = f"""WITH {changes_ctes(MERCHANTS, "m_")},
{_TRANSACTION_CTES},
versions AS (
  SELECT merchant_id, source_ts_ms, source_offset, fee_percentage
  FROM m_conformed
  WHERE merchant_id IS NOT NULL AND fee_percentage IS NOT NULL AND source_ts_ms IS NOT NULL
),
settled AS (
  SELECT *, epoch_us(created_at) // 1000 AS t FROM (
    SELECT *, {_utc_date_of_micros('created_at')} AS transaction_date FROM live
  ) WHERE status = 'SETTLED'
),
priced AS (
  SELECT s.merchant_id, s.transaction_date, s.currency, s.amount, s.source_partition, s.source_offset,
    (SELECT fee_percentage FROM versions v WHERE v.merchant_id = s.merchant_id AND s.t IS NOT NULL
     ORDER BY (v.source_ts_ms <= s.t) DESC,
              CASE WHEN v.source_ts_ms <= s.t THEN v.source_ts_ms END DESC,
              CASE WHEN v.source_ts_ms <= s.t THEN v.source_offset END DESC,
              v.source_ts_ms ASC, v.source_offset ASC
     LIMIT 1) AS fee_percentage
  FROM settled s
)
SELECT merchant_id, transaction_date, currency,
  CAST(count(*) AS BIGINT) AS settled_transactions,
  CAST(count_if(fee_percentage IS NULL) AS BIGINT) AS unpriced_transactions,
  CAST(sum(amount) AS DOUBLE) AS settled_volume,
  CAST(round(coalesce(sum(amount * fee_percentage), 0), 2) AS DOUBLE) AS fees,
  CAST(sum(amount) - round(coalesce(sum(amount * fee_percentage), 0), 2) AS DOUBLE) AS net_after_fees
FROM priced GROUP BY merchant_id, transaction_date, currency"""

ACCOUNT_CURRENCY_MISMATCH_SQL = f"""WITH {changes_ctes(ACCOUNTS, "a_")},
{_TRANSACTION_CTES},
accounts_now AS (
  SELECT merchant_id, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id {_NEWEST}) AS rn
    FROM a_conformed WHERE account_id IS NOT NULL
  ) WHERE rn = 1 AND NOT is_deleted
)
SELECT * FROM live t
WHERE t.merchant_id IS NOT NULL AND t.currency IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts_now a WHERE a.merchant_id = t.merchant_id AND a.currency = t.currency)"""

REFUND_LATENCY_SQL = TRANSACTION_LAYERS + f""", valid AS (
  SELECT * FROM tagged
  WHERE rejection_reason IS NULL AND transaction_id IS NOT NULL AND source_ts_ms IS NOT NULL
),
settles AS (
  SELECT transaction_id, min(source_ts_ms) AS settled_ms FROM valid WHERE status = 'SETTLED' GROUP BY transaction_id
),
refunds AS (
  SELECT transaction_id, source_ts_ms AS refunded_ms, merchant_id FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_ts_ms, source_offset) AS rn
    FROM valid WHERE status = 'REFUNDED'
  ) WHERE rn = 1
),
lat AS (
  SELECT r.merchant_id, {_utc_date_of_millis('r.refunded_ms')} AS refund_date,
    (r.refunded_ms - s.settled_ms) / 3600000.0 AS h
  FROM refunds r JOIN settles s USING (transaction_id)
  WHERE r.refunded_ms >= s.settled_ms
)
SELECT merchant_id, refund_date, CAST(count(*) AS BIGINT) AS refunds,
  quantile_disc(h, 0.5) AS latency_p50_hours, quantile_disc(h, 0.95) AS latency_p95_hours,
  max(h) AS latency_max_hours
FROM lat GROUP BY merchant_id, refund_date"""

MERCHANT_STATUS_HISTORY_SQL = f"""WITH {changes_ctes(MERCHANTS)},
newest AS (
  SELECT *, (status, fee_percentage, is_deleted) AS tracked FROM conformed WHERE merchant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY merchant_id, source_ts_ms ORDER BY source_offset DESC) = 1
),
versions AS (
  SELECT *, make_timestamp(source_ts_ms * 1000) AS valid_from FROM newest
  WINDOW w AS (PARTITION BY merchant_id ORDER BY source_ts_ms NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER w
)
SELECT merchant_id, status, fee_percentage, is_deleted, valid_from, lead(valid_from) OVER w AS valid_to,
  row_number() OVER w = count(*) OVER (PARTITION BY merchant_id) AS is_current, source_ts_ms
FROM versions WINDOW w AS (PARTITION BY merchant_id ORDER BY source_ts_ms NULLS FIRST)"""

SETTLEMENT_JOURNAL_SQL = TRANSACTION_LAYERS + f""", held AS (
  SELECT transaction_id, source_ts_ms, source_offset, merchant_id, currency,
    CASE WHEN NOT is_deleted AND status IN ('SETTLED', 'REFUNDED') THEN amount ELSE 0 END AS sales,
    CASE WHEN NOT is_deleted AND status = 'REFUNDED' THEN amount ELSE 0 END AS refunds
  FROM tagged WHERE rejection_reason IS NULL
),
steps AS (
  SELECT *, lag(merchant_id) OVER w AS old_merchant, lag(currency) OVER w AS old_currency,
    lag(sales) OVER w AS old_sales, lag(refunds) OVER w AS old_refunds
  FROM held WINDOW w AS (PARTITION BY transaction_id ORDER BY source_ts_ms NULLS FIRST, source_offset)
),
entries AS (
  SELECT source_ts_ms, merchant_id, currency, sales, refunds FROM steps
  UNION ALL
  SELECT source_ts_ms, old_merchant, old_currency, -old_sales, -old_refunds FROM steps WHERE old_sales IS NOT NULL
)
SELECT {_utc_date_of_millis('source_ts_ms')} AS booking_date, merchant_id, currency,
  sum(sales) AS sales, sum(refunds) AS refunds, sum(sales) - sum(refunds) AS net
FROM entries GROUP BY 1, 2, 3 HAVING sum(sales) <> 0 OR sum(refunds) <> 0"""


def _reconciliation_sql(spec: ChangeTableSpec, columns: tuple[str, ...], newer: str) -> str:
    key = spec.key
    values = "\nUNION ALL\n".join(
        f"""SELECT '{spec.name}', s.{key}, '{c}', 'VALUE', {newer} FROM ({_state_sql(spec)}) s
WHERE NOT s.is_deleted AND s.{key} IN (SELECT {key} FROM {spec.name})
  AND NOT EXISTS (SELECT 1 FROM {spec.name} e WHERE e.{key} = s.{key} AND e.{c} IS NOT DISTINCT FROM s.{c})"""
        for c in columns
    )
    return f"""SELECT '{spec.name}' AS table_name, coalesce(s.{key}, e.{key}) AS row_key, CAST(NULL AS VARCHAR) AS column_name,
  CASE WHEN s.{key} IS NULL THEN 'MISSING_IN_CHANGES' WHEN s.is_deleted THEN 'DELETED' ELSE 'MISSING_IN_EXPORT' END AS difference,
  false AS changed_since_export
FROM ({_state_sql(spec)}) s FULL JOIN (SELECT DISTINCT {key} FROM {spec.name}) e ON e.{key} = s.{key}
WHERE s.{key} IS NULL OR (s.is_deleted AND e.{key} IS NOT NULL) OR (NOT s.is_deleted AND e.{key} IS NULL)
UNION ALL
{values}"""


SOURCE_RECONCILIATION_SQL = "\nUNION ALL\n".join([
    _reconciliation_sql(MERCHANTS, ("name", "fee_percentage", "status", "created_at"),
                        "coalesce(s.updated_at > (SELECT max(updated_at) FROM merchants m WHERE m.merchant_id = s.merchant_id), false)"),
    _reconciliation_sql(ACCOUNTS, ("merchant_id", "currency", "created_at"), "false"),
])

DELIVERY_QUALITY_SQL = f"""WITH {_RECORD_SHAPES},
counted AS (
  SELECT *, key IS NOT NULL AND value IS NOT NULL
      AND row_number() OVER (PARTITION BY topic, key, value ORDER BY "offset", "partition") > 1 AS again
  FROM shaped
),
stored AS (SELECT topic, {_utc_date_of_micros('"timestamp"')} AS broker_date, count(*) AS n FROM change_messages GROUP BY 1, 2)
SELECT c.topic, s.broker_date, count(*) AS records, any_value(s.n) - count(*) AS exact_copies, count_if(again) AS redeliveries,
  avg(CAST(shape = 'malformed' AS INT)) AS malformed_share, avg(CAST(shape = 'tombstone' AS INT)) AS tombstone_share
FROM counted c JOIN stored s ON s.topic = c.topic AND s.broker_date = {_utc_date_of_micros('c."timestamp"')}
GROUP BY 1, 2"""

_KNOWN_FIELDS = " OR ".join(
    f"topic = '{s.topic}' AND field_name IN ({', '.join(repr(f) for f in s.fields)})" for s in (TRANSACTIONS, MERCHANTS, ACCOUNTS))

IMAGE_SCHEMA_DRIFT_SQL = f"""WITH {_RECORD_SHAPES},
envs AS (
  SELECT topic, "timestamp", CASE WHEN json_type(v, '$.payload') = 'OBJECT' THEN json_extract(v, '$.payload') ELSE CAST(v AS JSON) END AS e
  FROM all_records WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
images AS (
  SELECT topic, "timestamp", CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN json_extract(e, '$.after')
    WHEN json_type(e, '$.before') = 'OBJECT' THEN json_extract(e, '$.before') END AS image
  FROM envs
),
members AS (SELECT topic, "timestamp", image, unnest(json_keys(image)) AS field_name FROM images WHERE image IS NOT NULL),
typed AS (SELECT *, json_type(image, '$."' || field_name || '"') AS t FROM members)
SELECT topic, field_name,
  CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
         WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
  count(*) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen, any_value({_KNOWN_FIELDS}) AS is_known
FROM typed GROUP BY 1, 2, 3"""

RAW_LOG_BACKFILL_SQL = f"""SELECT l.*, CASE WHEN t."timestamp" >= TIMESTAMPTZ '2026-04-16 00:00:00+00' THEN 'stream' ELSE 'backfill' END AS load_mode
FROM ({RAW_LOG_SQL}) l
JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM change_messages WHERE topic = '{TRANSACTIONS.topic}') t
  ON t."partition" = l.source_partition AND t."offset" = l.source_offset"""

CAPTURED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, {spec.key} AS row_key, merchant_id, created_at, is_deleted, source_ts_ms, source_offset FROM ({sql})"
    for spec, sql in ((TRANSACTIONS, LEDGER_SQL), (MERCHANTS, MERCHANT_STATE_SQL), (ACCOUNTS, ACCOUNT_STATE_SQL)))

NULL_MERCHANT_EFFECTS_SQL = TRANSACTION_LAYERS + f""", stricter AS (
  SELECT * FROM tagged WHERE rejection_reason IS NULL AND merchant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id {_NEWEST}) = 1
)
SELECT o.transaction_id, CASE WHEN n.transaction_id IS NULL THEN 'REMOVED' ELSE 'REPLACED' END AS effect,
  o.source_ts_ms AS old_source_ts_ms, o.source_offset AS old_source_offset, o.amount AS old_amount,
  n.source_ts_ms AS new_source_ts_ms, n.source_offset AS new_source_offset, n.amount AS new_amount
FROM ledger o LEFT JOIN stricter n USING (transaction_id)
WHERE o.merchant_id IS NULL"""

# Each day's batch: a key's row changes when the day brings a greater change than all days before.
_CHANGE_SETS = TRANSACTION_LAYERS + f""", days AS (
  SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, {_utc_date_of_micros('"timestamp"')} AS batch_date FROM records
),
ranked AS (
  SELECT t.*, batch_date, row_number() OVER (PARTITION BY transaction_id
    ORDER BY source_ts_ms NULLS FIRST, source_offset, source_partition) AS place
  FROM tagged t JOIN days USING (source_partition, source_offset) WHERE rejection_reason IS NULL
),
daily AS (SELECT * FROM ranked QUALIFY place = max(place) OVER (PARTITION BY transaction_id, batch_date)),
change_sets AS (
  SELECT *, max(place) OVER (PARTITION BY transaction_id ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM daily QUALIFY held IS NULL OR place > held
)"""

CHANGE_SETS_SQL = _CHANGE_SETS + f"""
SELECT batch_date, CASE WHEN held IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type, {LEDGER_COLS} FROM change_sets"""

_GROUP = "merchant_id, transaction_date, currency"
_SAME_GROUP = " AND ".join(f"s.{c} IS NOT DISTINCT FROM p.{c}" for c in _GROUP.split(", "))
INCREMENTAL_GOLD_SQL = _CHANGE_SETS + f""", spans AS (
  SELECT *, {_utc_date_of_micros('created_at')} AS transaction_date, lead(batch_date) OVER (PARTITION BY transaction_id ORDER BY batch_date) AS until
  FROM change_sets
),
batches AS (SELECT batch_date AS day, row_number() OVER (ORDER BY batch_date) AS number FROM (SELECT DISTINCT batch_date FROM change_sets)),
states AS (
  SELECT number, day, {_GROUP}, count(*) AS n, count_if(status = 'SETTLED') AS sn, count_if(status = 'REFUNDED') AS rn,
    coalesce(sum(amount) FILTER (WHERE status = 'SETTLED'), 0) AS s, coalesce(sum(amount) FILTER (WHERE status = 'REFUNDED'), 0) AS r
  FROM batches JOIN spans ON batch_date <= day AND (until IS NULL OR until > day)
  WHERE NOT is_deleted GROUP BY number, day, {_GROUP}
),
changed AS (
  SELECT {", ".join(f"s.{c}" for c in _GROUP.split(", "))}, max(s.day) AS changed_on
  FROM states s LEFT JOIN states p ON p.number = s.number - 1 AND {_SAME_GROUP}
  WHERE p.number IS NULL OR (s.n, s.sn, s.rn, s.s, s.r) != (p.n, p.sn, p.rn, p.s, p.r)
  GROUP BY ALL
)
SELECT s.*, changed_on FROM gold s JOIN changed p ON {_SAME_GROUP}"""

# A record belongs to the row its images name, else to the one its broker key names.
ERASED_RAW_LOG_SQL = TRANSACTION_LAYERS + f""", keyed AS (
  SELECT "partition" AS source_partition, "offset" AS source_offset,
    CASE WHEN json_type(k, '$.payload') = 'OBJECT' THEN json_extract(k, '$.payload') ELSE k END AS k
  FROM (SELECT *, CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS k FROM (SELECT *, try(decode(key)) AS t FROM records))
),
erased_ids AS (
  SELECT c.source_partition, c.source_offset FROM conformed c JOIN keyed USING (source_partition, source_offset)
  JOIN ledger l ON l.is_deleted AND l.transaction_id = coalesce(c.transaction_id, {_member('k', '$.transaction_id', T.StringType())})
)
SELECT kafka_key, cdc_operation, source_ts_ms, CASE WHEN e.source_offset IS NULL THEN before_image END AS before_image,
  CASE WHEN e.source_offset IS NULL THEN after_image END AS after_image, CASE WHEN e.source_offset IS NULL THEN raw_json END AS raw_json,
  ingested_at, ingest_date, source_partition, source_offset, e.source_offset IS NOT NULL AS erased
FROM ({RAW_LOG_SQL}) LEFT JOIN erased_ids e USING (source_partition, source_offset)"""

INACTIVE_MERCHANT_SQL = TRANSACTION_LAYERS + f""", choices AS (
  SELECT l.*, h.status AS merchant_status, h.is_deleted AS gone, h.source_ts_ms AS version_ms, s.created_at AS since,
    h.source_ts_ms IS NULL OR CAST(h.source_ts_ms AS HUGEINT) * 1000 <= epoch_us(l.created_at) AS in_effect
  FROM live l JOIN ({MERCHANT_STATE_SQL}) s USING (merchant_id) JOIN ({MERCHANT_STATUS_HISTORY_SQL}) h USING (merchant_id)
  WHERE l.created_at IS NOT NULL
),
chosen AS (
  SELECT *, CASE WHEN created_at < since THEN 'BEFORE_MERCHANT' WHEN in_effect AND gone THEN 'DELETED'
    WHEN merchant_status <> 'ACTIVE' THEN 'NOT_ACTIVE' END AS reason
  FROM choices QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY in_effect DESC, CASE WHEN in_effect THEN -version_ms ELSE version_ms END NULLS LAST) = 1
)
SELECT transaction_id, merchant_id, created_at, amount, currency, status, reason, merchant_status FROM chosen WHERE reason IS NOT NULL"""

_COMPARED = ("merchant_id", "amount", "currency", "status", "created_at", "updated_at", "is_deleted")
_CHANGED = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)
VERSION_DIFF_SQL = TRANSACTION_LAYERS + f""", earlier AS (
  SELECT t.* FROM tagged t JOIN (SELECT DISTINCT "partition", "offset" FROM records WHERE "timestamp" < TIMESTAMPTZ '2026-04-16 00:00:00+00') r
    ON r."partition" = source_partition AND r."offset" = source_offset
  WHERE rejection_reason IS NULL QUALIFY row_number() OVER (PARTITION BY transaction_id {_NEWEST}) = 1
),
compared AS (
  SELECT transaction_id, CASE WHEN o.source_offset IS NULL THEN 'ADDED' WHEN n.source_offset IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS difference,
    list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS columns, o.amount AS old_amount, n.amount AS new_amount,
    o.status AS old_status, n.status AS new_status, o.is_deleted AS old_is_deleted, n.is_deleted AS new_is_deleted
  FROM earlier o FULL JOIN ledger n USING (transaction_id)
)
SELECT transaction_id, difference, CASE WHEN difference = 'CHANGED' THEN columns END AS changed_columns, * EXCLUDE (transaction_id, difference, columns)
FROM compared WHERE len(columns) > 0"""


def _first(event: str, when: str) -> str:
    return f"make_timestamptz(CASE WHEN min(source_ts_ms) FILTER ({when}) BETWEEN -62135596800000 AND 253402300799999 " \
           f"THEN min(source_ts_ms) FILTER ({when}) * 1000 END) AS first_{event}_at"


_FIRSTS = ",\n  ".join(
    [_first("seen", "true"), *[_first(s.lower(), f"NOT t.is_deleted AND t.status = '{s}'") for s in ("PENDING", "SETTLED", "REFUNDED")],
     _first("deleted", "t.is_deleted")]).replace("source_ts_ms", "t.source_ts_ms")
LIFECYCLE_SQL = TRANSACTION_LAYERS + f"""SELECT transaction_id, any_value(l.status) AS status, any_value(l.is_deleted) AS is_deleted, count(*) AS changes,
  {_FIRSTS}
FROM tagged t JOIN ledger l USING (transaction_id) WHERE rejection_reason IS NULL GROUP BY transaction_id"""

PENDING_BALANCE_SQL = TRANSACTION_LAYERS + f""", changes AS (SELECT * FROM tagged WHERE rejection_reason IS NULL),
dates AS (
  SELECT DISTINCT {_utc_date_of_millis('source_ts_ms')} AS balance_date, floor(source_ts_ms / 86400000.0) AS day
  FROM changes WHERE source_ts_ms BETWEEN -62135596800000 AND 253402300799999
),
standing AS (
  SELECT d.balance_date, c.* FROM dates d JOIN changes c ON c.source_ts_ms IS NULL OR floor(c.source_ts_ms / 86400000.0) <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.balance_date, transaction_id {_NEWEST}) = 1
)
SELECT balance_date, merchant_id, currency, count(*) AS pending_count, CAST(sum(amount) AS DECIMAL(28,2)) AS pending_amount, min(created_at) AS oldest_created_at
FROM standing WHERE status = 'PENDING' AND NOT is_deleted GROUP BY balance_date, merchant_id, currency"""

LEDGER_WITH_MEMO_SQL = TRANSACTION_LAYERS + f"""SELECT l.*, CASE WHEN json_type(e, '$.after') = 'OBJECT' THEN {_member('e', '$.after.memo', T.StringType())}
  ELSE {_member('e', '$.before.memo', T.StringType())} END AS memo
FROM ledger l JOIN envelopes r ON r."partition" = source_partition AND r."offset" = source_offset"""
