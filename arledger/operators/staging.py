"""Stage analytics and record flattening.

Inputs are tables that ``sources.stage`` makes: the file listing (``stage_files``), parsed
lines (``parsed_lines``), one status row per file (``file_status``) or digests of the
files' contents (``file_digests``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.feeds import AR, AR_MANIFEST_PATTERN, CUSTOMER, FEEDS, PAYMENT
from arledger.functions import file_extension, matches_whole, utc_date, utc_week_start
from arledger.schemas import CUSTOMER_RECORD_FIELDS, LOADED_RAW_DATA_FIELDS, PAYMENT_RECORD_FIELDS


def feed_of(path: str | Column) -> Column:
    """The feed whose load pattern matches the whole path, else NULL."""
    expr = None
    for feed in FEEDS:
        cond = matches_whole(path, feed.load_pattern)
        expr = F.when(cond, F.lit(feed.key)) if expr is None else expr.when(cond, F.lit(feed.key))
    return expr


def stage_scan_json(lines: DataFrame) -> DataFrame:
    """Every non-blank line of every file, parsed, with unparsable lines kept aside."""
    return lines.where(~F.col("blank")).select(
        "filename", "uploadtime", F.col("line_no").cast("int").alias("line_no"), "raw",
        F.when(F.col("raw").isNull(), F.col("line")).alias("corrupt_line"))


def stage_file_metadata(status: DataFrame) -> DataFrame:
    """Per file: time and counts of lines, blank lines, records and unparsable lines."""
    return status.select("filename", "uploadtime", "n_lines", "n_blank", "n_records", "n_corrupt")


def stage_pattern_filter(files: DataFrame) -> DataFrame:
    """Which load patterns and which manifest pattern select each staged file."""
    f = F.col("filename")
    return files.select("filename",
                        matches_whole(f, AR.load_pattern).alias("ar_load"),
                        matches_whole(f, CUSTOMER.load_pattern).alias("customer_load"),
                        matches_whole(f, PAYMENT.load_pattern).alias("payment_load"),
                        matches_whole(f, AR_MANIFEST_PATTERN).alias("ar_manifest"))


def file_catalog(files: DataFrame) -> DataFrame:
    """One catalog row per staged file: name, flattened flag, extension, modification time."""
    return files.select(F.col("filename").alias("file_name"),
                        F.lit(False).alias("is_flattened"),
                        file_extension("filename").alias("file_type"),
                        F.col("uploadtime").alias("last_updated_date"))


def late_arriving_files(files: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Files whose modification date is more than ``max_lag_days`` after the date in their name.

    The data date is the eight digits YYYYMMDD right after the first
    'details_' (any case) in the file name.
    """
    base = F.substring_index("filename", "/", -1)
    digits = F.regexp_extract(base, r"(?is)^(?:(?!details_).)*details_(\d{8})", 1)
    data_date = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    out = files.select("filename", data_date.alias("data_date"), "uploadtime")
    out = out.withColumn("lag_days", F.datediff(utc_date("uploadtime"), "data_date"))
    return out.where(F.col("data_date").isNotNull() & (F.col("lag_days") > max_lag_days))


def duplicate_content_files(digests: DataFrame) -> DataFrame:
    """Files whose content equals another file's, with the group's first name and size."""
    same = digests.groupBy("digest", "size").agg(F.min("filename").alias("first_filename"),
                                                 F.count(F.lit(1)).alias("copies"))
    return (digests.join(same.where("copies >= 2"), ["digest", "size"])
            .select("filename", "first_filename", "copies"))


def quarantine_broken_files(status: DataFrame) -> DataFrame:
    """Files with unparsable lines: first bad line, number of bad lines, feed."""
    return status.where("n_corrupt > 0").select(
        "filename", "uploadtime", F.col("first_bad_line").cast("int").alias("first_bad_line"),
        F.col("n_corrupt").alias("bad_lines"), feed_of("filename").alias("feed"))


def feed_weekly_volume(status: DataFrame) -> DataFrame:
    """Files, rejected files and loadable records per feed and ISO week of arrival."""
    per_file = status.select(
        feed_of("filename").alias("feed"),
        utc_week_start("uploadtime").alias("week_start"),
        (F.col("n_corrupt") > 0).alias("rejected"), "n_records")
    return (per_file.where(F.col("feed").isNotNull())
            .groupBy("feed", "week_start")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(F.col("rejected"), 1)).alias("n_rejected_files"),
                 F.coalesce(F.sum(F.when(~F.col("rejected"), F.col("n_records"))), F.lit(0))
                 .cast("bigint").alias("n_records")))


def _json_type(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit(None))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "STRING", F.lit("string"))
            .otherwise(F.lit("number")))


def feed_field_profile(records: DataFrame) -> DataFrame:
    """Per feed and top-level field: records having it, JSON nulls and JSON types seen.

    ``records`` holds ``feed`` and ``raw``; fields are counted per record, so
    the shuffle carries one small row per (feed, field, type) after the
    map-side aggregation.
    """
    fields = records.select("feed", F.explode(
        F.try_variant_get("raw", "$", "map<string,variant>")).alias("field", "value"))
    typed = fields.select("feed", "field", F.is_variant_null("value").alias("is_null"),
                          _json_type(F.col("value")).alias("t"))
    return (typed.groupBy("feed", "field")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
                 F.array_join(F.array_sort(F.collect_set("t")), ",").alias("json_types")))


# Values of these types must be written in full: no partial dates, no fractions or booleans as ids.
STRICT_FORMS = {"date": r"^\d{4}-\d{2}-\d{2}$", "bigint": r"^-?\d+$", "int": r"^-?\d+$"}


def _typed_fields(fields) -> list[Column]:
    out = []
    for name, dtype in fields:
        path = "$['" + name + "']"
        value = F.try_variant_get("raw", path, dtype.lower())
        if form := STRICT_FORMS.get(dtype.lower()):
            value = F.when(F.try_variant_get("raw", path, "string").rlike(form), value)
        out.append(value.alias(name))
    return out


def typed_records(staging: DataFrame, fields, *more: str) -> DataFrame:
    """Staging records as typed rows, keeping the source file and the columns ``more``."""
    return staging.select("filename", *more, *_typed_fields(fields))


def flatten_ar_records(staging: DataFrame) -> DataFrame:
    """AR staging records as typed raw-invoice rows, keeping the source file."""
    return staging.select("filename", *_typed_fields(LOADED_RAW_DATA_FIELDS))


def flatten_customer_records(staging: DataFrame) -> DataFrame:
    """Customer staging records as typed customer-master rows, keeping the source file."""
    return staging.select("filename", *_typed_fields(CUSTOMER_RECORD_FIELDS))


def flatten_payment_records(staging: DataFrame) -> DataFrame:
    """Payment staging records as typed payment-master rows, keeping the source file."""
    return staging.select("filename", *_typed_fields(PAYMENT_RECORD_FIELDS))
