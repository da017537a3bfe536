"""Viewing star jobs: load checks, ingest of the three sources, the star join and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widetable.operators import relational, summarize, viewing
from widetable.session import materialized, new_output_dir, stored
from widetable.sources.person_table import upsert_days
from widetable.sources.text import read_typed_tsv
from widetable.sources import (
    TUNINGS_SCHEMA,
    VIEWERS_SCHEMA,
    read_household_wide,
    read_telecast_lines,
    read_tunings,
    read_viewers,
    table_path,
)

# The 40 analysis dimensions of the star, in the order the reports and the model refer to them.
DIMENSIONS = [
    "viewing_source_type", "viewing_source", "daily_person_weight", "gender", "age", "education",
    "occupation", "hispanic_flag", "race", "language_spoken", "education_break",
    "relation_to_hoh", "hh_size", "hoh_race", "hoh_origin", "hh_language", "kids_under18",
    "kids_under12", "kids_under6", "kids_under3", "teens", "state_code", "state_desc",
    "marital_status", "cable_status", "owns_pc", "hh_income", "has_internet",
    "internet_hours_home", "internet_hours_work", "distributor_type", "distributor_name",
    "program_name", "episode_name", "broadcast_date", "start_time", "duration", "daypart",
    "detail_type", "standard_type",
]

MEASURE = "live_mins"


# ----------------------------------------------------------------------------- sources

def tunings_typed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter records with the four minutes columns cast from delivered text to numbers."""
    return viewing.typed_tunings(read_tunings(spark, data_dir))


def tunings_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter records delivered more than once, with the number of copies."""
    return viewing.repeated_records(read_tunings(spark, data_dir, parallel=False))


def telecast_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw telecast line split at every tab, empty and trailing fields kept."""
    return viewing.split_lines(read_telecast_lines(spark, data_dir))


def telecast_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of telecast lines that cannot become telecast rows, with the reason."""
    return viewing.rejected_lines(read_telecast_lines(spark, data_dir))


def telecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed telecast dimension parsed from the raw programme text."""
    return viewing.parse_telecasts(read_telecast_lines(spark, data_dir))


def telecast_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the programme text, write the quarantine and the typed table, return the table."""
    lines = read_telecast_lines(spark, data_dir)
    out = new_output_dir(spark, "telecast_ingest")
    viewing.rejected_lines(lines).write.parquet(f"{out}/rejected")
    viewing.parse_telecasts(lines).write.parquet(f"{out}/telecasts")
    return spark.read.parquet(f"{out}/telecasts")


def viewer_latest_snapshot(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current person dimension: each person's latest delivered row(s), with conflicts,
    kept as a table into which new delivery days are upserted (see ``person_table``)."""
    target = table or new_output_dir(spark, "person_table")
    return upsert_days(spark, read_viewers(spark, data_dir), target)


def viewer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person keys whose latest delivery day holds differing rows."""
    return viewing.key_conflicts(read_viewers(spark, data_dir))


def source_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and the stored schema of each source table, as a load check."""
    tables = {
        **{t: spark.read.parquet(table_path(data_dir, t)) for t in STAR_SOURCES},
        "household_wide": read_household_wide(spark, table_path(data_dir, "household_wide"), parallel=False),
    }
    parts = []
    for name, df in tables.items():
        schema = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows",
                F.lit(len(df.columns)).alias("columns"), F.lit(schema).alias("schema"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------------------- the star

def star_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed records, current persons and parsed telecasts: the three inputs of the star."""
    records = viewing.typed_tunings(read_tunings(spark, data_dir))
    persons = viewing.latest_persons(read_viewers(spark, data_dir))
    tele = viewing.parse_telecasts(read_telecast_lines(spark, data_dir))
    return records, persons, tele


def build_star(records: DataFrame, persons: DataFrame, tele: DataFrame) -> DataFrame:
    """Join records to persons on (household_id, person_id) and to telecasts on
    (program_id, telecast_key). Inner joins: null and unmatched keys drop out, and a record
    matching k persons and m telecasts appears k x m times.

    The telecast side is joined first: it is a dimension measured before it is broadcast, so the
    record stream is never shuffled on the telecast key, where one live event holds a large share
    of all rows. Persons are joined next, broadcast when measured small and otherwise by a
    shuffle on the person key, where adaptive execution splits any hot partition.
    """
    person_cols = [c for c in persons.columns if c not in viewing.PERSON_KEY and c != "conflict"]
    tele_cols = [c for c in tele.columns if c not in viewing.TELECAST_KEY]
    p = relational.prepare_dimension(persons.select(*viewing.PERSON_KEY, *person_cols))
    t = relational.prepare_dimension(tele)
    joined = records.join(t, viewing.TELECAST_KEY, "inner").join(p, viewing.PERSON_KEY, "inner")
    return joined.select(*viewing.TUNINGS_COLUMNS, *person_cols, *tele_cols)


STAR_SOURCES = ["tunings", "viewers", "telecast_lines"]


def star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewing star: built from the three sources and written once per delivery as a table
    in the shared folder; every report reads that table (with column pruning) instead of
    repeating the snapshot, the text parse and the joins."""
    paths = [table_path(data_dir, t) for t in STAR_SOURCES]

    def build(out: str) -> None:
        build_star(*star_parts(spark, data_dir)).write.parquet(f"{out}/star")

    return spark.read.parquet(f"{materialized(spark, 'viewing_star', paths, (), build)}/star")


def viewing_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and unmatched records after each join of the star, in one pass.

    Each record is tagged with how many persons and telecasts share its keys; the stage row
    counts are sums of those fan-outs, so no join output is materialised to count it.
    """
    records, persons, tele = star_parts(spark, data_dir)
    n_person_cols = len(persons.columns) - 3
    n_tele_cols = len(tele.columns) - 2
    n_rec = len(records.columns)
    tagged = relational.join_fanout(records, persons, viewing.PERSON_KEY, "_pm")
    tagged = relational.join_fanout(tagged, tele, viewing.TELECAST_KEY, "_tm")
    pm, tm = F.col("_pm"), F.col("_tm")
    a = tagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(pm).alias("persons_joined"),
        F.sum(tm).alias("telecasts_joined"),
        F.sum(pm * tm).alias("star"),
        F.count(F.when(pm == 0, 1)).alias("u_p"),
        F.count(F.when(tm == 0, 1)).alias("u_t"),
        F.count(F.when((pm == 0) | (tm == 0), 1)).alias("u_s"),
    )
    def stage(name, rows, columns, unmatched):
        return F.struct(F.lit(name).alias("stage"), rows.cast("bigint").alias("rows"),
                        F.lit(columns).alias("columns"), unmatched.cast("bigint").alias("unmatched"))

    stages = F.array(
        stage("records", F.col("records"), n_rec, F.lit(0)),
        stage("persons_joined", F.col("persons_joined"), n_rec + n_person_cols, F.col("u_p")),
        stage("telecasts_joined", F.col("telecasts_joined"), n_rec + n_tele_cols, F.col("u_t")),
        stage("star", F.col("star"), n_rec + n_person_cols + n_tele_cols, F.col("u_s")),
    )
    return a.select(F.inline(stages)).select(
        "stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("columns").cast("int"), "unmatched",
    )


def viewing_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star's quarantine report and join audit, and the star itself; return the
    written star."""
    out = new_output_dir(spark, "viewing_star_load")
    viewing.rejected_lines(read_telecast_lines(spark, data_dir)).write.parquet(f"{out}/rejected_lines")
    viewing_join_audit(spark, data_dir).write.parquet(f"{out}/join_audit")
    build_star(*star_parts(spark, data_dir)).write.parquet(f"{out}/star")
    return spark.read.parquet(f"{out}/star")


def load_star_from_text(spark: SparkSession, records: str, persons: str, lines: DataFrame) -> DataFrame:
    """Load the viewing star from text deliveries and return it as written.

    ``records`` and ``persons`` are files or folders of tab-separated text whose first line names the
    columns; ``lines`` has the numbered lines of the programme file. Lines that do not parse are
    written to a quarantine table beside the star.
    """
    typed = viewing.typed_tunings(read_typed_tsv(spark, records, TUNINGS_SCHEMA))
    current = viewing.latest_persons(read_typed_tsv(spark, persons, VIEWERS_SCHEMA))
    out = new_output_dir(spark, "viewing_star_text")
    viewing.rejected_lines(lines).write.parquet(f"{out}/rejected_lines")
    build_star(typed, current, viewing.parse_telecasts(lines)).write.parquet(f"{out}/star")
    return spark.read.parquet(f"{out}/star")


# ----------------------------------------------------------------------------- reports

def viewing_dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean live minutes for every value of each of the 40 dimensions, ranked by mean."""
    s = summarize.dimension_summary(star(spark, data_dir), DIMENSIONS, MEASURE)
    return summarize.rank_by_mean(s, MEASURE).select(
        "dimension", "value_text", "value_num", f"mean_{MEASURE}", "row_count",
        F.col("rank").cast("int"),
    )


def top_groups_per_dimension(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-mean values of each dimension (the rank filter runs before the shuffle
    of the window, so each task forwards at most ``n`` rows per dimension)."""
    s = summarize.dimension_summary(star(spark, data_dir), DIMENSIONS, MEASURE)
    return summarize.rank_by_mean(s, MEASURE, top=n).select(
        "dimension", "value_text", "value_num", f"mean_{MEASURE}", "row_count",
        F.col("rank").cast("int"),
    )


def viewing_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-value mean, spread, counts and range of live minutes for all 40 dimensions."""
    s = summarize.dimension_summary(star(spark, data_dir), DIMENSIONS, MEASURE, full=True)
    return summarize.rank_by_value(s).select(
        "dimension", "value_text", "value_num", f"mean_{MEASURE}", f"stddev_{MEASURE}",
        "key_count", "row_count", f"min_{MEASURE}", f"max_{MEASURE}",
        F.col("key_rank").cast("int"),
    )


def live_minutes_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average live minutes per daypart, highest first."""
    s = summarize.dimension_summary(star(spark, data_dir), ["daypart"], MEASURE)
    r = summarize.rank_by_mean(s, MEASURE)
    return r.select(F.col("value_text").alias("daypart"), f"mean_{MEASURE}", F.col("rank").cast("int"))


def _stats_by(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    g = summarize.group_stats(star(spark, data_dir).select(key, MEASURE), key, MEASURE)
    return g.select(
        key, f"mean_{MEASURE}", f"stddev_{MEASURE}", "key_count", "row_count",
        f"min_{MEASURE}", f"max_{MEASURE}", F.col("key_rank").cast("int"),
    )


def live_minutes_stats_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, counts and range of live minutes per viewer age, ordered by age."""
    return _stats_by(spark, data_dir, "age")


def live_minutes_stats_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, counts and range of live minutes per daily person weight."""
    return _stats_by(spark, data_dir, "daily_person_weight")


def live_minutes_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line through the per-age mean live minutes, each age counting once."""
    return summarize.trend_line(live_minutes_stats_by_age(spark, data_dir), "age", f"mean_{MEASURE}")


def live_minutes_weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line through the per-weight mean live minutes, each weight value counting once."""
    return summarize.trend_line(
        live_minutes_stats_by_weight(spark, data_dir), "daily_person_weight", f"mean_{MEASURE}"
    )


def daypart_source_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean live minutes by (daypart, source type), by each alone, and overall, in one result."""
    s = star(spark, data_dir).select("daypart", "viewing_source_type", MEASURE)
    g = (
        s.groupingSets(
            [["daypart", "viewing_source_type"], ["daypart"], ["viewing_source_type"], []],
            "daypart", "viewing_source_type",
        )
        .agg(F.avg(MEASURE).alias(f"mean_{MEASURE}"), F.count(F.lit(1)).alias("row_count"),
             F.grouping_id().alias("_gid"))
    )
    level = (
        F.when(F.col("_gid") == 0, "both").when(F.col("_gid") == 1, "daypart")
        .when(F.col("_gid") == 2, "source").otherwise("all")
    )
    return g.select(level.alias("level"), "daypart", "viewing_source_type", f"mean_{MEASURE}", "row_count")


def approx_live_minutes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live minutes per daypart (rank error
    about 1/accuracy), with the exact count of values."""
    s = star(spark, data_dir).select("daypart", MEASURE).where(F.col(MEASURE).isNotNull())
    q = F.percentile_approx(MEASURE, [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("daypart").agg(F.count(MEASURE).alias("n"), q.alias("_q"))
    return g.select("daypart", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ----------------------------------------------------------------------------- record reports

def _typed_with_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return tunings_typed_minutes(spark, data_dir).where(F.col("program_id").isNotNull())


def program_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme: records, distinct households and persons reached, total live minutes.

    One scan and cascading aggregates: (programme, household, person), then (programme,
    household), then programme. Each level is smaller than the last. Records are dealt out by
    programme and household, which spreads a hot programme and serves the first two levels.
    """
    records = read_tunings(spark, data_dir, parallel=False).where(F.col("program_id").isNotNull())
    t = viewing.typed_tunings(relational.dealt_by(records, "program_id", "household_id"))
    people = t.groupBy("program_id", "household_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("live_mins").alias("m")
    )
    homes = people.groupBy("program_id", "household_id").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m"),
        F.count("person_id").alias("p"),
    )
    return homes.groupBy("program_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("households"),
        F.sum("p").alias("persons"), F.sum("m").alias("live_minutes"),
    )


def approx_program_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct households per programme, one pass, no distinct shuffle."""
    t = read_tunings(spark, data_dir).where(F.col("program_id").isNotNull())
    return t.groupBy("program_id").agg(
        F.approx_count_distinct("household_id", rsd).alias("approx_households")
    )


def top_programs_by_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` programmes with the most live minutes; no minutes rank last; ties by id."""
    t = _typed_with_program(spark, data_dir)
    totals = t.groupBy("program_id").agg(F.sum("live_mins").alias("live_minutes"))
    order = [F.col("live_minutes").desc_nulls_last(), F.col("program_id").asc()]
    # orderBy + limit plans a per-task top-k; the rank window then sees only k rows.
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def time_shift_lift_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme: live, same-day, 3-day and 7-day minute totals and the 7-day lift."""
    t = _typed_with_program(spark, data_dir)
    g = t.groupBy("program_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(a) for c, a in [
            ("live_mins", "live_total"), ("live_sd_mins", "live_sd_total"),
            ("live3_mins", "live3_total"), ("live7_mins", "live7_total")]]
    )
    return g.select(
        "*", (F.col("live7_total") - F.col("live_total")).alias("lift7"),
        F.when(F.col("live_total") != 0, F.col("live7_total") / F.col("live_total")).alias("lift_ratio"),
    )


def person_viewing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel person: records, distinct telecasts, live and 7-day minute totals.

    One scan and two partially aggregated levels: (person, telecast), then person.
    """
    t = tunings_typed_minutes(spark, data_dir).where(F.col("person_id").isNotNull())
    per_telecast = t.groupBy("household_id", "person_id", "telecast_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("live_mins").alias("l"), F.sum("live7_mins").alias("l7")
    )
    return per_telecast.groupBy("household_id", "person_id").agg(
        F.sum("n").alias("records"),
        F.count("telecast_key").alias("telecasts"),
        F.coalesce(F.sum("l"), F.lit(0.0)).alias("live_total"),
        F.coalesce(F.sum("l7"), F.lit(0.0)).alias("live7_total"),
    )


def viewer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered person row with the days it was current, for point-in-time joins.

    A row holds from its delivery day to the day before the person's next one (null: still current).
    Exact repeats count once; different rows of one person and day are all kept and marked. The
    ranges are worked out from each person's delivery days, so a late delivery simply splits one.
    """
    rows = read_viewers(spark, data_dir).distinct()
    days = rows.groupBy(*viewing.PERSON_KEY, "as_of_date").agg((F.count("*") > 1).alias("conflict"))
    later = F.lead("as_of_date").over(Window.partitionBy(*viewing.PERSON_KEY).orderBy("as_of_date"))
    ranges = days.withColumn("valid_to", F.date_sub(later, 1))
    return rows.join(ranges, [*viewing.PERSON_KEY, "as_of_date"]).select(
        *rows.columns, F.col("as_of_date").alias("valid_from"), "valid_to", "conflict"
    )


def viewing_star_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewing star with each person as delivered for the day the telecast aired.

    Records whose telecast has no readable date, or whose person had no row yet on that day, drop
    out: a later delivery never stands in for a missing earlier one.
    """
    aired = telecasts(spark, data_dir).withColumn("aired", viewing.broadcast_day()).where("aired IS NOT NULL")
    persons = read_viewers(spark, data_dir).distinct()
    deliveries = persons.groupBy(*viewing.PERSON_KEY).agg(F.collect_set("as_of_date").alias("days"))
    # Each record finds the one delivery day that was current, and then joins that day's rows only.
    current = F.array_max(F.filter("days", lambda day: day <= F.col("aired")))
    joined = (
        tunings_typed_minutes(spark, data_dir)
        .join(relational.prepare_dimension(aired), viewing.TELECAST_KEY)
        .join(relational.prepare_dimension(deliveries), viewing.PERSON_KEY)
        .withColumn("as_of_date", current)
        .join(relational.prepare_dimension(persons), [*viewing.PERSON_KEY, "as_of_date"])
    )
    keys = {*viewing.PERSON_KEY, *viewing.TELECAST_KEY}
    person = [c for c in VIEWERS_SCHEMA.names if c not in keys]
    return joined.select(
        *viewing.TUNINGS_COLUMNS, *person, *[c for c in viewing.TELECAST_FIELDS if c not in keys]
    )


def program_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each programme's live minutes by the values of every viewer attribute, as a share of the
    programme's minutes and against the same value's share of all viewing."""
    rows = star(spark, data_dir).where(F.col(MEASURE).isNotNull())
    value = ["dimension", "value_text", "value_num"]
    attributes = DIMENSIONS[DIMENSIONS.index("gender") : DIMENSIONS.index("internet_hours_work") + 1]
    minutes = (
        summarize.melt_dimensions(rows, attributes, MEASURE, "program_id")
        .groupBy("program_id", *value).agg(F.sum(MEASURE).alias("live_minutes"))
    )
    programs = rows.groupBy("program_id").agg(F.sum(MEASURE).alias("program_minutes"))
    overall = minutes.groupBy(*[F.col(c).alias(f"all_{c}") for c in value]).agg(
        F.sum("live_minutes").alias("value_minutes")
    )
    total = rows.agg(F.sum(MEASURE)).first()[0]
    same_value = [F.col(c).eqNullSafe(F.col(f"all_{c}")) for c in value]
    part = lambda a, b: F.col(a) / F.nullif(b, F.lit(0.0))
    return (
        minutes.join(programs, "program_id").join(overall, same_value)
        .withColumn("share", part("live_minutes", F.col("program_minutes")))
        .withColumn("overall_share", part("value_minutes", F.lit(total).cast("double")))
        .select("program_id", *value, "live_minutes", "share", "overall_share",
                part("share", F.col("overall_share")).alias("share_ratio"))
    )


def program_daypart_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme and daypart: live and live-plus-7 minutes and the lift between them."""
    telecasts = viewing.parse_telecasts(read_telecast_lines(spark, data_dir))
    dayparts = relational.prepare_dimension(telecasts.select(*viewing.TELECAST_KEY, "daypart"))
    totals = (
        tunings_typed_minutes(spark, data_dir).join(dayparts, viewing.TELECAST_KEY)
        .groupBy("program_id", "daypart")
        .agg(F.coalesce(F.sum("live_mins"), F.lit(0.0)).alias("live_total"),
             F.coalesce(F.sum("live7_mins"), F.lit(0.0)).alias("live7_total"))
    )
    live, live7 = F.col("live_total"), F.col("live7_total")
    return totals.select("*", (live7 - live).alias("lift7"), F.when(live != 0, live7 / live).alias("lift_ratio"))


def program_episode_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airing of a programme: its viewers, and how many of them also viewed the airing before.

    An airing is all telecasts of a programme with one start. Viewers are distinct persons, whatever
    they watched of it; an airing that nobody viewed is listed too.
    """
    telecasts = viewing.parse_telecasts(read_telecast_lines(spark, data_dir))
    starts = viewing.telecast_starts(telecasts).where("program_id IS NOT NULL").distinct()
    order = Window.partitionBy("program_id").orderBy("start")
    airings = starts.select("program_id", "start").distinct().withColumn(
        "previous_start", F.lag("start").over(order)
    )
    person = ["household_id", "person_id"]
    views = (
        read_tunings(spark, data_dir).where("person_id IS NOT NULL")
        .join(relational.prepare_dimension(starts), viewing.TELECAST_KEY)
        .select("program_id", "start", *person).distinct()
    )
    with_previous = views.join(relational.prepare_dimension(airings), ["program_id", "start"])
    before = views.select("program_id", F.col("start").alias("previous_start"), *person, F.lit(1).alias("seen"))
    counts = with_previous.join(before, ["program_id", "previous_start", *person], "left").groupBy(
        "program_id", "start").agg(F.count("*").alias("viewers"), F.count("seen").alias("returned"))
    sizes = counts.select("program_id", F.col("start").alias("previous_start"), F.col("viewers").alias("base"))
    return (
        airings.join(counts, ["program_id", "start"], "left")
        .join(sizes, ["program_id", "previous_start"], "left")
        .select(
            "program_id", "start", F.coalesce("viewers", F.lit(0)).alias("viewers"), "previous_start",
            F.when(F.col("previous_start").isNotNull(), F.coalesce("returned", F.lit(0))).alias("returned"),
            (F.coalesce("returned", F.lit(0)) / F.col("base")).alias("retention"),
        )
    )


def live_minutes_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the variation in live minutes the values of each dimension explain.

    ``explained`` is the share of the squared deviations that disappears if every record is measured
    against the mean of its own value instead of the overall mean; ``adjusted`` takes off what as many
    random groups would explain. One pass over the star serves all dimensions.
    """
    rows = star(spark, data_dir).where(F.col(MEASURE).isNotNull())
    value = ["dimension", "value_text", "value_num"]
    groups = summarize.melt_dimensions(rows, DIMENSIONS, MEASURE).groupBy(*value).agg(
        F.count("*").alias("n"), (F.var_pop(MEASURE) * F.count("*")).alias("within")
    )
    found = groups.groupBy("dimension").agg(F.count("*").alias("value_count"), F.sum("within").alias("within"))
    n, total = rows.agg(F.count("*"), F.var_pop(MEASURE) * F.count("*")).first()
    within, values = F.col("within"), F.coalesce("value_count", F.lit(0))
    left = within / F.nullif(F.lit(n) - values, F.lit(0)) / F.nullif(F.lit(total or 0.0) / max(n - 1, 1), F.lit(0.0))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, DIMENSIONS))).alias("dimension"))
    return names.join(found, "dimension", "left").select(
        "dimension", values.alias("value_count"),
        F.greatest(F.lit(0.0), 1 - within / F.nullif(F.lit(total or 0.0), F.lit(0.0))).alias("explained"),
        (1 - left).alias("adjusted"),
    )


def program_reach_plan(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The programmes that together reach the most viewers, chosen one at a time.

    Each step takes the programme with the most viewers whom no earlier choice reaches (the smaller
    number on a tie); choosing ends after ``k`` programmes or when nobody is left. A step is one count
    over a table with one row per viewer, and only the choices come to the driver.
    """
    views = read_tunings(spark, data_dir).where("program_id IS NOT NULL AND person_id IS NOT NULL")
    people = stored(views.groupBy("household_id", "person_id").agg(F.collect_set("program_id").alias("programs")),
                    "viewer_programs")

    def sizes(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("programs").alias("program_id")).groupBy("program_id").agg(
            F.count("*").alias("viewers"))

    everybody, chosen, left, reached = people.count(), [], people, 0
    while len(chosen) < k:
        best = sizes(left).orderBy(F.desc("viewers"), "program_id").first()
        if best is None:
            break
        reached += best.viewers
        chosen.append((len(chosen) + 1, best.program_id, best.viewers, reached, reached / everybody))
        left = left.where(~F.array_contains("programs", best.program_id))
    schema = "step int, program_id bigint, added_viewers bigint, reached_viewers bigint, reached_share double"
    return spark.createDataFrame(chosen, schema).join(sizes(people), "program_id").select(
        "step", "program_id", "viewers", "added_viewers", "reached_viewers", "reached_share"
    )
