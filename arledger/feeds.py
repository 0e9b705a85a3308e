"""The three JSON feeds and their table names.

A feed ties a type key to the job that loads it, the staging table its records
go to, the manifest table that lists its files and the path pattern that
selects its files in the stage.  Patterns are regular expressions matched
against the whole stage-relative path, case-sensitively.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    key: str
    job_name: str
    staging_table: str
    manifest_table: str
    load_pattern: str
    audit_prefix: str


# Feed definitions: type key, job name, staging table, manifest table,
# load pattern and the prefix of the audit description.  The payment
# pattern is upper case, so lower-case payment_details files match no feed.
AR = Feed("AR_DATA", "AR_DATA_TO_SNOWFLAKE", "AR_DETAILS", "ARDETAILS_AUDIT",
          r".*ar_details_.*[.]json", "AR data")
CUSTOMER = Feed("CUSTOMER_DATA", "CUSTOMER_DATA_TO_SNOWFLAKE", "CUSTOMER_DETAILS",
                "CUSTOMERDETAILS_AUDIT", r".*customer_details_.*[.]json", "Customer data")
PAYMENT = Feed("PAYMENT_DATA", "PAYMENT_DATA_TO_SNOWFLAKE", "PAYMENT_DETAILS",
               "PAYMENTDETAILS_AUDIT", r".*PAYMENT_DETAILS_.*[.]json", "Payment data")

FEEDS = (AR, CUSTOMER, PAYMENT)

# The AR manifest registration uses a looser pattern than the AR load: its dot
# before "json" is unescaped and matches any character ("...xjson").
AR_MANIFEST_PATTERN = r".*ar_details_.*.json"

# Where each feed's manifest rows go; any other feed type is an error.
MANIFEST_TABLES = {f.key: f.manifest_table for f in FEEDS}

# Source label written into every feed's audit request.
STAGE_SOURCE_LABEL = "S3"


def feed_by_key(key: str) -> Feed:
    for feed in FEEDS:
        if feed.key == key:
            return feed
    raise ValueError(f"unknown feed type {key!r}; expected one of "
                     f"{', '.join(f.key for f in FEEDS)}")


def feed_by_manifest(table: str) -> Feed:
    for feed in FEEDS:
        if feed.manifest_table == table:
            return feed
    raise ValueError(f"unknown manifest table {table!r}")
