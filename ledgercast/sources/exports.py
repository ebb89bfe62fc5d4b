"""Parse and validate raw CSV transaction exports, given as one row per line with ``file_name`` and ``line_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.csv_text import parse_iso_date, matches_fully, split_fields
from ledgercast.functions.money import count_where, total
from ledgercast.functions.reshape import explode_records
from ledgercast.sources.schemas import TRANSACTIONS

FIELDS = TRANSACTIONS.fieldNames()
PARTITION_COLUMNS = ("status", "period")

# Accepted numeric formats; matching values always fit the declared column types.
MCC_PATTERN = r"-?[0-9]{1,18}(?:\.0)?"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"

_VALUE_KINDS = ("empty", "integer", "decimal", "date", "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as one row per line."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array of each line's values, or null if the quoting is malformed.

    Exploding a single-element array blocks predicate pushdown, so downstream filters do not each reparse the line.
    """
    return lines.select(
        "*", F.explode(F.array(split_fields(F.col("line_text")))).alias("fields")
    )


def _with_text_columns(lines: DataFrame) -> DataFrame:
    """Add one string column per field (null if empty), plus ``skipped`` and ``well_formed`` flags."""
    text_columns = {
        name: F.expr(f"nullif(get(fields, {index}), '')")
        for index, name in enumerate(FIELDS)
    }
    flag_columns = {
        "skipped": F.expr(f"line_text = '' OR get(fields, 0) <=> '{FIELDS[0]}'"),
        "well_formed": F.expr(f"size(fields) <=> {len(FIELDS)}"),
    }
    return with_fields(lines).withColumns(text_columns | flag_columns).drop("fields")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding its ``status``, its first validation error as ``reason``, and its typed fields.

    The status is 'skipped' for empty lines and headers, otherwise 'rejected' or 'accepted'. Fields are null
    unless the line is accepted. Invalid lines never fail the job. Supports batch and streaming DataFrames.
    """
    reason = (
        F.when(F.col("skipped"), None)
        .when(~F.col("well_formed"), "malformed")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("transaction_date"), "bad_date")
        .when(~matches_fully(F.col("mcc_group"), MCC_PATTERN), "bad_mcc")
        .when(~matches_fully(F.col("amount"), AMOUNT_PATTERN), "bad_amount")
    )
    status = (
        F.when(F.col("skipped"), "skipped")
        .when(F.isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    classified_lines = (
        _with_text_columns(lines)
        .withColumn("transaction_date", parse_iso_date(F.col("transaction_date")))
        .select("*", F.explode(F.array(reason)).alias("reason"))
        .withColumns(
            {"status": status, "mcc_group": F.substring_index("mcc_group", ".", 1)}
        )
    )
    is_accepted = F.col("status") == "accepted"
    typed_columns = [
        F.when(is_accepted, F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in TRANSACTIONS
    ]
    return classified_lines.select(*lines.columns, "status", "reason", *typed_columns)


def prepare_for_storage(classified_lines: DataFrame) -> DataFrame:
    """Drop skipped lines and add the transaction month as ``period``. Only rejected lines keep their raw text.

    When partitioned by :data:`PARTITION_COLUMNS`, accepted and quarantined rows are partitions of one table,
    so each line is parsed once and a write commits both or neither.
    """
    return classified_lines.filter("status <> 'skipped'").withColumns(
        {
            "line_text": F.when(F.col("status") == "rejected", F.col("line_text")),
            "period": F.trunc("transaction_date", "month"),
        }
    )


def accepted(classified_lines: DataFrame) -> DataFrame:
    """Return the accepted lines as typed transactions."""
    return classified_lines.filter("status = 'accepted'").drop(
        "line_text", "reason", *PARTITION_COLUMNS
    )


def rejected(classified_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return classified_lines.filter("status = 'rejected'").drop(
        *FIELDS, *PARTITION_COLUMNS
    )


def audit_files(classified_lines: DataFrame) -> DataFrame:
    """Reconcile each file: count lines by status and report the user count, total amount and date range loaded."""
    status_counts = [
        count_where(f"status = '{s}'").alias(f"n_{s}")
        for s in ("skipped", "rejected", "accepted")
    ]
    return classified_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *status_counts,
        F.count_distinct("user_id").alias("n_users"),
        total().alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def _infer_value_kind(text: Column) -> Column:
    return (
        F.when(text.isNull(), "empty")
        .when(~F.substring(text, 1, 1).between("-", "9"), "text")
        .when(matches_fully(text, "-?[0-9]++"), "integer")
        .when(matches_fully(text, r"-?[0-9]++\.[0-9]++"), "decimal")
        .when(parse_iso_date(text).isNotNull(), "date")
        .otherwise("text")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count each field's values by kind across well-formed lines and infer its type from the most frequent."""
    records = _with_text_columns(lines).filter("well_formed AND NOT skipped")
    value_kinds = records.select(
        [_infer_value_kind(F.col(name)).alias(name) for name in FIELDS]
    )
    counts = value_kinds.agg(
        *[
            count_where(f"{name} = '{kind}'").alias(f"{name}_{kind}")
            for name in FIELDS
            for kind in _VALUE_KINDS
        ]
    )
    counts_per_field = explode_records(
        {"column_name": f"'{name}'", "position": str(position)}
        | {f"n_{kind}": f"{name}_{kind}" for kind in _VALUE_KINDS}
        for position, name in enumerate(FIELDS, start=1)
    )
    n_numeric = F.col("n_integer") + F.col("n_decimal")
    n_date = F.col("n_date")
    n_text = F.col("n_text")
    max_count = F.greatest(n_numeric, n_date, n_text)
    inferred_type = (
        F.when(n_numeric == max_count, "number")
        .when(n_date == max_count, "date")
        .otherwise("text")
    )
    return counts.select(counts_per_field).withColumns(
        {
            "inferred_type": F.when(max_count > 0, inferred_type),
            "n_misfit": n_numeric + n_date + n_text - max_count,
        }
    )
