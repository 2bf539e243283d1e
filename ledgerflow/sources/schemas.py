"""Declared schemas of the ledger sources, marts and logs.

Money is ``decimal(23,8)``, rates ``decimal(14,8)``; keys are ``bigint`` and
timestamps carry no time zone.  The column spellings ``debet`` and ``cource``
are kept so that files stay interchangeable with existing ledger exports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSTING = _schema(
    ("oper_date", DateType()),
    ("credit_account_rk", LongType()),
    ("debet_account_rk", LongType()),
    ("credit_amount", MONEY),
    ("debet_amount", MONEY),
    ("loaded_at", TimestampNTZType()),
)

BALANCE = _schema(
    ("on_date", DateType()),
    ("account_rk", LongType()),
    ("balance_out", MONEY),
)

ACCOUNT = _schema(
    ("account_rk", LongType()),
    ("account_number", StringType()),
    ("char_type", StringType()),
    ("currency_rk", LongType()),
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
)

CURRENCY = _schema(
    ("currency_rk", LongType()),
    ("currency_code", StringType()),
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
)

EXCHANGE_RATE = _schema(
    ("currency_rk", LongType()),
    ("reduced_cource", RATE),
    ("data_actual_date", DateType()),
    ("data_actual_end_date", DateType()),
)

LEDGER_ACCOUNT = _schema(
    ("ledger_account", IntegerType()),
    ("chapter", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "ft_posting_f": POSTING,
    "ft_balance_f": BALANCE,
    "md_account_d": ACCOUNT,
    "md_currency_d": CURRENCY,
    "md_exchange_rate_d": EXCHANGE_RATE,
    "md_ledger_account_s": LEDGER_ACCOUNT,
}

LOG_REQUEST = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("message", StringType()),
    ("message_type", IntegerType()),
)

AUDIT_LOG = _schema(
    ("record_id", LongType()),
    ("date_time", TimestampNTZType()),
    ("pid", LongType()),
    ("message", StringType()),
    ("message_type", IntegerType()),
    ("usename", StringType()),
    ("datname", StringType()),
    ("client_addr", StringType()),
    ("application_name", StringType()),
    ("backend_start", TimestampNTZType()),
)

TRANSFER_LOG = _schema(
    ("log_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("message", StringType()),
)

TURNOVER = _schema(
    ("on_date", DateType()),
    ("account_rk", LongType()),
    ("credit_amount", MONEY),
    ("credit_amount_rub", MONEY),
    ("debet_amount", MONEY),
    ("debet_amount_rub", MONEY),
)

REPORT_KEYS = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
REPORT_MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
REPORT_CLASSES = ["rub", "val", "total"]

# Value columns in report order: each measure, within it each class, the value
# column followed by its never-filled rounded twin ``r_<measure>_<class>``.
REPORT_VALUE_COLUMNS = [
    name
    for measure in REPORT_MEASURES
    for cls in REPORT_CLASSES
    for name in (f"{measure}_{cls}", f"r_{measure}_{cls}")
]
REPORT_COLUMNS = REPORT_KEYS + REPORT_VALUE_COLUMNS

REPORT = StructType(
    [
        StructField("from_date", DateType(), True),
        StructField("to_date", DateType(), True),
        StructField("chapter", StringType(), True),
        StructField("ledger_account", StringType(), True),
        StructField("characteristic", StringType(), True),
    ]
    + [StructField(name, MONEY, True) for name in REPORT_VALUE_COLUMNS]
)

# The fourteen columns the monthly fill inserts; closing and r_* columns are
# derived or left empty.
FILL_COLUMNS = REPORT_KEYS + [
    f"{measure}_{cls}" for measure in ("balance_in", "turn_deb", "turn_cre") for cls in REPORT_CLASSES
]

EXTREMES = _schema(
    ("transaction_date", DateType()),
    ("min_credit_amount", MONEY),
    ("max_credit_amount", MONEY),
    ("min_debit_amount", MONEY),
    ("max_debit_amount", MONEY),
)

LATE_POSTING = StructType(
    list(POSTING.fields)
    + [StructField("late_days", IntegerType(), True), StructField("after_month_end", BooleanType(), True)]
)
