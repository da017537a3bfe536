"""The viewing star's inputs: typed meter records, parsed telecast text and current persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widetable.functions.parsing import digits_only, parse_decimal, split_tabs
from widetable.operators.relational import dealt_by

MINUTE_COLUMNS = ["live_mins", "live_sd_mins", "live3_mins", "live7_mins"]
TUNINGS_COLUMNS = ["household_id", "person_id", "program_id", "telecast_key",
                   "viewing_source_type", "viewing_source", *MINUTE_COLUMNS, "reported_at"]

# Field names of the programme file, in the order of its header line.
TELECAST_FIELDS = ["program_id", "telecast_key", "distributor_type", "distributor_name",
                   "program_name", "episode_name", "broadcast_date", "start_time", "duration",
                   "daypart", "detail_type", "standard_type"]

PERSON_KEY = ["household_id", "person_id"]
TELECAST_KEY = ["program_id", "telecast_key"]


def typed_tunings(tunings: DataFrame) -> DataFrame:
    """Meter records with the four minutes columns read as numbers; other columns unchanged."""
    return tunings.select(
        *[parse_decimal(c).alias(c) if c in MINUTE_COLUMNS else F.col(c) for c in TUNINGS_COLUMNS]
    )


def repeated_records(tunings: DataFrame) -> DataFrame:
    """Records stored more than once (all columns equal, nulls equal), with their copy count."""
    return (
        dealt_by(tunings, *TUNINGS_COLUMNS).groupBy(*TUNINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, fields, field_count)``: every line cut at every tab, empty fields kept."""
    fields = split_tabs("line")
    return lines.select("line_no", fields.alias("fields"), F.size(fields).alias("field_count"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and the first rejection reason that applies (null if accepted).

    Reasons, in order: empty (blank or white space only), header (first field is the header's
    first name), field_count (not exactly 12 fields), bad_key (first two fields not digits).
    """
    fields = split_tabs("line")
    f0, f1 = F.get(fields, 0), F.get(fields, 1)
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .when(f0 == F.lit("program_id"), F.lit("header"))
        .when(F.size(fields) != len(TELECAST_FIELDS), F.lit("field_count"))
        .when(~(digits_only(f0) & digits_only(f1)), F.lit("bad_key"))
    )
    return lines.select(
        "line_no", "line", fields.alias("fields"), F.size(fields).alias("field_count"),
        reason.alias("reason"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine report: ``(line_no, reason, field_count, line)`` of lines that do not parse."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "line_no", "reason", "field_count", "line"
    )


def parse_telecasts(lines: DataFrame) -> DataFrame:
    """Typed telecast rows, one per distinct accepted line text.

    Keys become bigint and duration a number (trimmed decimal, else null); every other field stays
    text exactly as written.
    """
    accepted = classify_lines(lines).where(F.col("reason").isNull()).select("line").distinct()
    fields = split_tabs("line")
    cols = []
    for i, name in enumerate(TELECAST_FIELDS):
        v = F.get(fields, i)
        if name in TELECAST_KEY:
            v = v.try_cast("bigint")
        elif name == "duration":
            v = parse_decimal(v)
        cols.append(v.alias(name))
    return accepted.select(*cols)


def broadcast_day() -> Column:
    """The broadcast date as a date, read as yyyy-MM-dd or MM/dd/yyyy; null if it is neither."""
    return F.coalesce(
        F.when(F.col("broadcast_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("broadcast_date", "yyyy-MM-dd")),
        F.when(F.col("broadcast_date").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date("broadcast_date", "MM/dd/yyyy")),
    )


def telecast_starts(telecasts: DataFrame, *more: str) -> DataFrame:
    """``(program_id, telecast_key, start)`` and the columns ``more`` for telecasts whose date
    (yyyy-MM-dd or MM/dd/yyyy) and time (HH:mm:ss) parse; the start is a timestamp without time zone."""
    d = broadcast_day()
    tm = F.regexp_extract("start_time", r"^(\d{2}):(\d{2}):(\d{2})$", 0)
    hh = F.regexp_extract("start_time", r"^(\d{2}):(\d{2}):(\d{2})$", 1)
    mi = F.regexp_extract("start_time", r"^(\d{2}):(\d{2}):(\d{2})$", 2)
    ss = F.regexp_extract("start_time", r"^(\d{2}):(\d{2}):(\d{2})$", 3)
    start = F.when(
        (tm != "") & d.isNotNull(),
        F.try_make_timestamp_ntz(
            years=F.year(d), months=F.month(d), days=F.dayofmonth(d),
            hours=hh.cast("int"), mins=mi.cast("int"), secs=ss.cast("int"),
        ),
    )
    return telecasts.select("program_id", "telecast_key", start.alias("start"), *more).where(F.col("start").isNotNull())


def latest_persons(viewers: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge person deliveries into the current person table: each key's latest distinct rows.

    ``current`` is a previous result of this function (its ``conflict`` column is recomputed), so
    deliveries can be upserted one day at a time or all at once with the same result, and
    re-applying a day changes nothing. ``conflict`` marks keys whose latest day holds several
    different rows. Exact repeats collapse in a partial aggregate before any shuffle by key, and
    the key-level steps are aggregates and joins, which adaptive execution can split when one
    key is hot.
    """
    cols = viewers.columns
    rows = viewers
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    distinct_rows = rows.distinct()
    latest = distinct_rows.groupBy(*PERSON_KEY).agg(F.max("as_of_date").alias("_latest"))
    kept = distinct_rows.join(latest, PERSON_KEY).where(F.col("as_of_date") == F.col("_latest"))
    kept = kept.drop("_latest")
    counts = kept.groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return kept.join(counts, PERSON_KEY).select(*cols, (F.col("_n") > 1).alias("conflict"))


def key_conflicts(viewers: DataFrame) -> DataFrame:
    """Person keys whose latest delivery day holds two or more different rows.

    ``distinct_rows`` counts the different rows; ``total_rows`` counts all rows of that key and
    day, repeats included.
    """
    latest = viewers.groupBy(*PERSON_KEY).agg(F.max("as_of_date").alias("as_of_date"))
    day_rows = viewers.join(latest, [*PERSON_KEY, "as_of_date"], "left_semi")
    per_row = day_rows.groupBy(*viewers.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*PERSON_KEY, "as_of_date")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("total_rows"))
        .where(F.col("distinct_rows") >= 2)
    )
