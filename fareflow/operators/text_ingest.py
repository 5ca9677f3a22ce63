"""Typed ingest of landing-file text lines.

Every line is judged once, in a single projection: header lines repeated at
the top of each landing file are skipped, lines with an unreadable number or
flag go to quarantine with a reason, and the rest become typed trips.
Unreadable timestamps become NULL and keep their line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from fareflow.functions import text as P
from fareflow.functions.values import holds
from fareflow.schema import DROPOFF, PICKUP, RAW_FIELDS, RAW_COLUMNS, TEXT_FILE, TEXT_ID

_STATUS = "__status"
ACCEPTED, QUARANTINED, HEADER = "accepted", "quarantined", "header"


def _raw(name: str) -> Column:
    return F.col(f"`{name}`")


def is_header(columns: list[str] = RAW_COLUMNS) -> Column:
    """True for a line whose every trip field holds its own column name."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & holds(_raw(c) == F.lit(c))
    return cond


def _trimmed(name: str) -> str:
    return f"__t_{name}"


def _with_trimmed(lines: DataFrame) -> DataFrame:
    """Add every trip field once trimmed, so the parsers below share the work."""
    return lines.select("*", *[P.clean_text(_raw(c)).alias(_trimmed(c)) for c in RAW_COLUMNS])


def _typed(name: str, dtype: T.DataType) -> tuple[Column, Column | None]:
    """Parsed value and readability test (None when any text is acceptable)."""
    raw = F.col(_trimmed(name))
    if isinstance(dtype, T.IntegerType):
        return P.parse_int(raw, True), P.int_readable(raw, True)
    if isinstance(dtype, T.DoubleType):
        return P.parse_double(raw, True), P.double_readable(raw, True)
    if isinstance(dtype, T.TimestampNTZType):
        return P.parse_timestamp(raw, True), None
    if name == "store_and_fwd_flag":
        return P.parse_flag(raw, True), P.flag_readable(raw, True)
    return raw, None


def _judgment() -> tuple[dict[str, Column], Column, Column]:
    """Typed columns, status and reason, all as expressions over the raw text."""
    typed, problems = {}, []
    for name, dtype in RAW_FIELDS:
        value, readable = _typed(name, dtype)
        typed[name] = value.cast(dtype).alias(name)
        if readable is not None:
            problems.append(F.when(~readable, F.lit(f"unreadable {name}")))
    reason = F.concat_ws("; ", *problems)
    status = (
        F.when(is_header(), F.lit(HEADER))
        .when(reason != "", F.lit(QUARANTINED))
        .otherwise(F.lit(ACCEPTED))
    )
    return typed, status, F.when(reason != "", reason)


def _text_name(name: str) -> str:
    return f"__text_{name}"


def judge_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Typed trip columns plus ``__status`` and ``reason`` for every line.

    ``keep_text`` also keeps the original fields of quarantined lines, so one pass of
    parsing serves both the accepted trips and the quarantine.
    """
    typed, status, reason = _judgment()
    text = [_raw(c).alias(_text_name(c)) for c in RAW_COLUMNS] if keep_text else []
    judged = _with_trimmed(lines).select(
        _raw(TEXT_ID), _raw(TEXT_FILE), *typed.values(), status.alias(_STATUS), reason.alias("reason"), *text
    )
    bad = F.col(_STATUS) == QUARANTINED
    return judged.withColumns({_text_name(c): F.when(bad, F.col(_text_name(c))) for c in RAW_COLUMNS}) if keep_text else judged


def quarantine_of(judged: DataFrame) -> DataFrame:
    """Quarantined lines of a ``judge_lines(..., keep_text=True)`` result:
    ``row_id``, ``file_name``, the original text fields and the reason."""
    return judged.filter(F.col(_STATUS) == QUARANTINED).select(
        TEXT_ID, TEXT_FILE, *[F.col(_text_name(c)).alias(c) for c in RAW_COLUMNS], "reason"
    )


def accepted_trips(judged: DataFrame) -> DataFrame:
    """Lines that became typed trips, keyed by ``row_id``, typed like the raw trips."""
    return judged.filter(F.col(_STATUS) == ACCEPTED).select(TEXT_ID, TEXT_FILE, *RAW_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines with their original text fields and the reason.

    Judged again from the text (cheap expressions), so no join is needed.
    """
    _, status, reason = _judgment()
    return (
        _with_trimmed(lines)
        .select(*[_raw(c) for c in lines.columns], status.alias(_STATUS), reason.alias("reason"))
        .filter(F.col(_STATUS) == QUARANTINED)
        .drop(_STATUS)
    )


def text_trip_ingest(lines: DataFrame) -> DataFrame:
    return accepted_trips(judge_lines(lines))


def delivered_trips(accepted: DataFrame) -> DataFrame:
    """Each trip once with ``deliveries``, the lines that brought it; line ids and files don't count."""
    return accepted.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))


def delivery_report(trips: DataFrame) -> DataFrame:
    """Trips, revenue and redelivered lines per pickup date; NULL pickups form a NULL date."""
    return trips.groupBy(F.to_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
    )


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """``row_id`` with parsed pickup and dropoff; every line is kept."""
    return lines.select(
        _raw(TEXT_ID),
        P.parse_timestamp(_raw(PICKUP)).alias(PICKUP),
        P.parse_timestamp(_raw(DROPOFF)).alias(DROPOFF),
    )


def ingest_report(judged: DataFrame) -> DataFrame:
    """Per landing file: lines, accepted, quarantined, headers and NULL pickups."""
    st = F.col(_STATUS)
    return judged.groupBy(TEXT_FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st == ACCEPTED).cast("long").alias("accepted"),
        F.count_if(st == QUARANTINED).cast("long").alias("quarantined"),
        F.count_if(st == HEADER).cast("long").alias("headers"),
        F.count_if((st == ACCEPTED) & F.col(PICKUP).isNull()).cast("long").alias("null_pickups"),
    )
