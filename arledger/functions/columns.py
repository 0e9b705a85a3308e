"""Column expressions used across the jobs.

Each helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_late(inv_age: str | Column = "inv_age",
            term_days: str | Column = "term_days") -> Column:
    """True when the invoice was paid after its term; false when either is NULL."""
    return F.coalesce(_col(inv_age) > _col(term_days), F.lit(False))


def late_flag(inv_age: str | Column = "inv_age",
              term_days: str | Column = "term_days") -> Column:
    """1 for a late payment, else 0 (a NULL age or term counts as on time)."""
    return F.when(_col(inv_age) > _col(term_days), F.lit(1)).otherwise(F.lit(0))


def delayed_time(inv_age: str | Column = "inv_age",
                 term_days: str | Column = "term_days") -> Column:
    """Signed days paid after the term: negative when early, NULL with its inputs."""
    return _col(inv_age) - _col(term_days)


def on_time_score(total: str | Column, late: str | Column) -> Column:
    """(total - late) * 5 / total as a double: 5 is always on time, 0 always late."""
    t = _col(total)
    return ((t - _col(late)) * F.lit(5)).cast("double") / t.cast("double")


def rating_bucket(score: str | Column) -> Column:
    """Bad for [0, 2.5], Average for (2.5, 4], Good above 4, else NULL.

    The ranges are tested in this order with inclusive bounds, so a score of
    exactly 2.5 is Bad and exactly 4 is Average.
    """
    s = _col(score)
    return (F.when(s.between(0, 2.5), F.lit("Bad"))
            .when(s.between(2.5, 4), F.lit("Average"))
            .when(s > 4, F.lit("Good")))


def audit_message(state: str | Column) -> Column:
    """The audit log's message for a run state; a NULL state reads 'None'."""
    s = _col(state)
    return (F.when(s == "success", F.lit("DAG succeeded"))
            .when(s == "failed", F.lit("DAG failed"))
            .otherwise(F.concat(F.lit("DAG is in "), F.coalesce(s, F.lit("None")),
                                F.lit(" state"))))


def audit_run_id(job_name: str | Column, run_id: str | Column) -> Column:
    """'<job>_<n>' with n from 0 to 100.

    n is taken from the run's id (first 8 hex digits of its MD5, modulo 101)
    so that rerunning the audit gives the same label.
    """
    digest = F.substring(F.md5(_col(run_id).cast("string")), 1, 8)
    n = F.pmod(F.conv(digest, 16, 10).cast("bigint"), F.lit(101))
    return F.concat(_col(job_name), F.lit("_"), n.cast("string"))


def python_time_text(ts: str | Column) -> Column:
    """A timestamp as Python prints an aware UTC datetime, or 'None' when NULL.

    'YYYY-MM-DD HH:MM:SS+00:00', with '.ffffff' before the offset when the
    microseconds are not zero.
    """
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    seconds = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(utc, "SSSSSS")
    text = F.concat(seconds,
                    F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), micros)),
                    F.lit("+00:00"))
    return F.coalesce(text, F.lit("None"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_week_start(ts: str | Column) -> Column:
    """The Monday on or before the UTC date of a timestamp."""
    d = utc_date(ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def matches_whole(path: str | Column, pattern: str) -> Column:
    """True when the regex matches the entire string, case-sensitively.

    Only a newline ends a line for '.', as in Python's default regex mode.
    """
    return F.coalesce(_col(path).rlike("(?d)^(?:" + pattern + r")\z"), F.lit(False))


def file_extension(name: str | Column) -> Column:
    """Upper-cased text after the last '.', or the whole name when it has none."""
    return F.upper(F.substring_index(_col(name), ".", -1))
