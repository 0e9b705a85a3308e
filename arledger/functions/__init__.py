"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from arledger.functions.columns import (
    audit_message,
    audit_run_id,
    delayed_time,
    file_extension,
    is_late,
    late_flag,
    matches_whole,
    on_time_score,
    python_time_text,
    rating_bucket,
    utc_date,
    utc_week_start,
)

__all__ = ["audit_message", "audit_run_id", "delayed_time", "file_extension", "is_late",
           "late_flag", "matches_whole", "on_time_score", "python_time_text", "rating_bucket",
           "utc_date", "utc_week_start"]
