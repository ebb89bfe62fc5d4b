"""Explicit schemas for the input tables. Reads never use schema inference."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

_TRANSACTION = (
    StructType()
    .add("user_id", StringType())
    .add("transaction_date", DateType())
    .add("transaction_type", StringType())
    .add("mcc_group", LongType())
    .add("amount", DecimalType(18, 2))
)
_EXPORT_TAGS = (
    StructType()
    .add("dataset_transaction", StringType())
    .add("dataset_user", StringType())
)
_ENVELOPE = (
    StructType().add("message_id", LongType()).add("booked_at", TimestampNTZType())
)

TRANSACTION_COLUMNS = _TRANSACTION.fieldNames()

TRANSACTIONS = StructType(_TRANSACTION.fields + _EXPORT_TAGS.fields)
FEED = StructType(_ENVELOPE.fields + _TRANSACTION.fields)
TYPES = (
    StructType()
    .add("type_code", StringType())
    .add("explanation", StringType())
    .add("direction", StringType())
    .add("agent", StringType())
)
GROUPS = StructType().add("mcc_group", LongType()).add("explanation", StringType())
LINES = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line_text", StringType())
)

SCHEMAS_BY_TABLE = {
    "bank_transactions": TRANSACTIONS,
    "transaction_types": TYPES,
    "mcc_groups": GROUPS,
    "transaction_feed": FEED,
    "export_lines": LINES,
    "lookup_lines": LINES,
}

# Common CSV header aliases for each table, mapped to schema column names.
CSV_ALIASES = {"transaction_types": {"type": "type_code"}}
