"""Household jobs over the wide attribute table: profiling, cleaning, features, PCA, k-means."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widetable.functions.parsing import parse_decimal_or_nan
from widetable.operators import clean, cluster, features, profile, ridge
from widetable.session import input_fingerprint, mark_complete, materialized, new_output_dir, saved_output, stored
from widetable.sources import read_household_wide, read_tunings, table_path
from widetable.sources.text import read_csv, write_csv
from widetable.operators.viewing import typed_tunings
from widetable.operators import relational
from widetable.plans.viewing import star

ID = "household_id"
SPARSE_THRESHOLD = 200_000
PCA_COMPONENTS = 203
SEGMENTS = 200
SWEEP_KS = (2, 5, 10, 20, 50, 100, 200)


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide household table (one file or a folder of parts appended by position)."""
    return read_household_wide(spark, table_path(data_dir, "household_wide"))


# ----------------------------------------------------------------------------- profiling

def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile of the household table (one row per column), computed in one scan and
    saved once per table delivery; every profiling report and the sparsity cut read it."""
    path = table_path(data_dir, "household_wide")

    def build(out: str) -> None:
        profile.column_profile(households(spark, data_dir), ID).write.parquet(f"{out}/profile")

    return spark.read.parquet(f"{materialized(spark, 'household_profile', [path], (), build)}/profile")


def household_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute column: nulls before and after parsing, parse share, mean and class."""
    return profile_table(spark, data_dir).select(
        "column_name", "position", "nulls_raw", "nulls_parsed", "parsed_share", "mean",
        "is_numeric", "class",
    )


def household_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every attribute column over the values that parse as numbers."""
    return profile_table(spark, data_dir).select("column_name", "mean")


def household_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nulls in every column of the table, the identifier included."""
    return profile.null_counts(households(spark, data_dir))


def household_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding at least one value that parses as a number (a NaN mean counts)."""
    return profile_table(spark, data_dir).where("is_numeric").select("position", "column_name")


def household_column_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric or categorical by the column mean (null or exactly zero is categorical)."""
    return profile_table(spark, data_dir).select("column_name", "mean", "class", "parsed_share")


def household_sparse_columns(spark: SparkSession, data_dir: str, threshold: int = SPARSE_THRESHOLD) -> DataFrame:
    """Which columns survive the sparsity cut: kept when parsed nulls are at most ``threshold``."""
    p = profile_table(spark, data_dir)
    return p.select("column_name", "nulls_parsed", (F.col("nulls_parsed") <= F.lit(threshold)).alias("kept"))


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stored texts per column, to spot constants and codes cheaply."""
    return profile.approx_distinct_texts(households(spark, data_dir), ID)


def household_part_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per household file and the running total as files are appended in name order."""
    hw = read_household_wide(spark, table_path(data_dir, "household_wide"), with_file_name=True, parallel=False)
    per_file = hw.select("file_name").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per file: the ordered window runs over the file list, not over the data.
    w = Window.orderBy("file_name")
    return per_file.select(
        "file_name", F.row_number().over(w).cast("int").alias("file_order"), "rows",
        F.sum("rows").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_rows"),
    )


def household_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A handful of raw rows for a quick look (no ordering promised); reads only what it needs."""
    hw = read_household_wide(spark, table_path(data_dir, "household_wide"), parallel=False)
    return hw.select(ID, "loc", "revenue").limit(n)


def household_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households whose stored revenue is null (empty or unparseable text does not count)."""
    return households(spark, data_dir).where(F.col("revenue").isNull()).select(ID, "loc")


def household_loc_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean parsed revenue and missing revenue per market area as stored."""
    hw = households(spark, data_dir).select("loc", parse_decimal_or_nan("revenue").alias("r"))
    ok = F.when(~F.isnan("r"), F.col("r"))
    return hw.groupBy("loc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(ok).alias("mean_revenue"),
        F.count(F.when(ok.isNull(), 1)).alias("revenue_missing"),
    )


# ----------------------------------------------------------------------------- cleaning

def household_cast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute parsed to double in place, in long form."""
    return clean.cast_all(households(spark, data_dir), ID)


def household_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed attributes with null and NaN replaced by zero, in long form."""
    return clean.zero_fill(households(spark, data_dir), ID)


def household_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed attributes with missing values replaced by the column mean, in long form."""
    return clean.mean_impute(households(spark, data_dir), ID)


def household_revenue_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rescaled to [0, 1] over its non-missing values."""
    hw = households(spark, data_dir).select(ID, "revenue")
    out = clean.minmax_scale_column(hw, "revenue", "revenue_scaled")
    return out.select(ID, "revenue", "revenue_scaled")


def kept_columns(spark: SparkSession, data_dir: str, threshold: int = SPARSE_THRESHOLD) -> list[str]:
    """Attributes that survive the sparsity cut, without ``loc``, in table order (read from the
    saved profile: one row per column)."""
    rows = profile_table(spark, data_dir).where(F.col("nulls_parsed") <= threshold).select(
        "column_name", "position").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position) if r.column_name != "loc"]


def household_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's cleaned attributes as one array in table column order."""
    hw = households(spark, data_dir)
    return clean.feature_array(hw, kept_columns(spark, data_dir), ID)


def household_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned attributes divided by their sample standard deviation (not centred), long form."""
    hw = households(spark, data_dir)
    cols = kept_columns(spark, data_dir)
    scaled, _ = features.standard_scale(clean.feature_array(hw, cols, ID))
    lookup = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("_i") + 1)
    pairs = scaled.select(ID, F.posexplode(F.arrays_zip("features", "scaled")).alias("_i", "_p"))
    return pairs.select(
        ID, lookup.alias("attribute"), F.col("_p.features").alias("value"),
        F.col("_p.scaled").alias("value_scaled"),
    )


def household_clean_export(spark: SparkSession, data_dir: str, threshold: int = SPARSE_THRESHOLD,
                           path: str | None = None) -> DataFrame:
    """Write the cleaned numeric table as CSV with a header and return it read back, long form.

    The write fails if the target folder exists. Nulls get their own marker and no value is
    trimmed, so the read-back equals what was written.
    """
    hw = households(spark, data_dir)
    cols = kept_columns(spark, data_dir, threshold)
    wide = clean.cleaned_wide(hw, cols, ID)
    target = path or f"{new_output_dir(spark, 'household_clean')}/csv"
    write_csv(wide, target)
    back = read_csv(spark, target, wide.schema)
    arr = back.select(ID, F.array(*cols).alias("_v"))
    return features.explode_array(arr, ID, "_v", cols, "attribute", "value")


# ----------------------------------------------------------------------------- PCA and k-means

def scaled_vectors(spark: SparkSession, data_dir: str):
    """All rows' cleaned, scaled vectors (repeats included) and the attribute names.

    The vectors are written once per table delivery as a table in the shared folder; the PCA,
    the segmentation and the sweep all read that table instead of re-parsing the wide rows.
    """
    path = table_path(data_dir, "household_wide")
    cols = kept_columns(spark, data_dir)

    def build(out: str) -> None:
        scaled, _ = features.standard_scale(clean.feature_array(households(spark, data_dir), cols, ID))
        scaled.select(ID, "scaled").write.parquet(f"{out}/vectors")

    folder = materialized(spark, "household_scaled", [path], (SPARSE_THRESHOLD,), build)
    return spark.read.parquet(f"{folder}/vectors"), cols


def _pca(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS):
    """Scaled vectors, attribute names, and the oriented PCA model (saved once per delivery)."""
    from pyspark.ml.feature import PCAModel
    import numpy as np

    vecs, cols = scaled_vectors(spark, data_dir)

    def build(out: str) -> None:
        model, signs, explained = features.fit_pca(vecs, k)
        model.write().save(f"{out}/model")
        spark.createDataFrame(
            [(i, float(signs[i]), float(explained[i])) for i in range(len(signs))],
            "component int, sign double, explained double",
        ).write.parquet(f"{out}/axes")

    folder = materialized(spark, "household_pca", [table_path(data_dir, "household_wide")],
                          (SPARSE_THRESHOLD, k), build)
    model = PCAModel.load(f"{folder}/model")
    axes = sorted(spark.read.parquet(f"{folder}/axes").collect())  # one row per component
    signs = np.array([a.sign for a in axes])
    explained = np.array([a.explained for a in axes])
    return vecs, cols, model, signs, explained


def household_pca_fit(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Principal axes of the scaled vectors with each axis's share of variance, long form."""
    _, cols, model, signs, explained = _pca(spark, data_dir, k)
    return features.pca_loadings(spark, model, signs, explained, cols)


def pca_scores(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """``(household_id, scores)`` for each distinct household on the oriented axes."""
    vecs, _, model, signs, _ = _pca(spark, data_dir, k)
    return features.pca_scores(vecs.dropDuplicates([ID]), model, signs).select(ID, "scores")


def household_pca_reduce(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Each distinct household's coordinates on the principal axes, long form."""
    s = pca_scores(spark, data_dir, k)
    return features.explode_array(s, ID, "scores", None, "component", "score")


def segment(spark: SparkSession, vecs: DataFrame, col: str, k: int, out: str, attributes: list[str]):
    """Cluster every row, save the centres with the assignments and the cost under ``out``."""
    vecs = vecs.persist(StorageLevel.MEMORY_AND_DISK)
    centres, _ = cluster.stable_kmeans(vecs, col, k)
    assigned = cluster.assign(vecs.dropDuplicates([ID]).select(ID, col), col, centres)
    assigned.select(ID, "cluster", "sq_distance").write.parquet(f"{out}/assignments")
    cluster.centres_frame(spark, centres, attributes).write.parquet(f"{out}/centres")
    all_rows = cluster.assign(vecs.select(col), col, centres).agg(F.sum("sq_distance")).first()[0]
    spark.createDataFrame([(int(len(centres)), float(all_rows or 0.0))], "k int, wssse double") \
        .write.parquet(f"{out}/cost")
    vecs.unpersist()
    return out


def _segmentation_dir(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> str:
    """Folder of the saved segmentation of this household table: a completed earlier run over
    the same files and parameters is reused, otherwise the segmentation runs and is saved."""
    key = input_fingerprint(spark, [table_path(data_dir, "household_wide")], "segments", k, SPARSE_THRESHOLD)
    out = saved_output(spark, "household_segments", key)
    if out is None:
        out = new_output_dir(spark, "household_segments")
        vecs, cols = scaled_vectors(spark, data_dir)
        segment(spark, vecs, "scaled", k, out, cols)
        mark_complete(spark, "household_segments", key, out)
    return out


def household_segmentation(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Households clustered on their cleaned, scaled attributes into ``k`` segments."""
    out = _segmentation_dir(spark, data_dir, k)
    return spark.read.parquet(f"{out}/assignments")


def household_kmeans_centers(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Segment centres in scaled attribute space, long form ``(cluster, attribute, value)``."""
    out = _segmentation_dir(spark, data_dir, k)
    return spark.read.parquet(f"{out}/centres")


def household_kmeans_cost(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Within-cluster sum of squared distances of the segmentation, over all rows."""
    out = _segmentation_dir(spark, data_dir, k)
    return spark.read.parquet(f"{out}/cost")


def household_segment_sizes(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Households per segment."""
    seg = household_segmentation(spark, data_dir, k)
    return seg.groupBy("cluster").agg(F.count(F.lit(1)).alias("households"))


def household_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = SWEEP_KS) -> DataFrame:
    """Elbow curve: within-cluster squared error of a segmentation for each cluster count."""
    vecs, _ = scaled_vectors(spark, data_dir)
    return cluster.sweep_costs(spark, vecs, "scaled", list(ks))


def household_segmentation_on_pca(spark: SparkSession, data_dir: str, k: int = SEGMENTS,
                                  components: int = PCA_COMPONENTS) -> DataFrame:
    """Households clustered on their principal-component scores instead of all attributes."""
    vecs, _, model, signs, _ = _pca(spark, data_dir, components)
    scores = features.pca_scores(vecs, model, signs).select(ID, "scores")
    names = [f"pc{i}" for i in range(len(signs))]
    out = new_output_dir(spark, "household_pca_segments")
    segment(spark, scores, "scores", k, out, names)
    return spark.read.parquet(f"{out}/assignments")


def segment_viewing_profile(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Mean live minutes, viewing rows and households per segment, over the meter records.

    The segment table has one row per household; it is broadcast only when measured small.
    """
    seg = household_segmentation(spark, data_dir, k).select(ID, "cluster")
    seg = relational.prepare_dimension(seg)
    rec = typed_tunings(read_tunings(spark, data_dir)).select(ID, "live_mins")
    joined = rec.join(seg, ID)
    return joined.groupBy("cluster").agg(
        F.avg("live_mins").alias("mean_live_mins"),
        F.count(F.lit(1)).alias("viewing_rows"),
        F.countDistinct(ID).alias("households"),
    )


def segment_daypart_mix(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Share of each segment's live minutes by daypart, over the viewing star."""
    seg = relational.prepare_dimension(household_segmentation(spark, data_dir, k).select(ID, "cluster").distinct())
    minutes = (
        star(spark, data_dir).select(ID, "daypart", "live_mins").join(seg, ID)
        .groupBy("cluster", "daypart").agg(F.coalesce(F.sum("live_mins"), F.lit(0.0)).alias("live_minutes"))
    )
    whole = minutes.groupBy("cluster").agg(F.nullif(F.sum("live_minutes"), F.lit(0.0)).alias("whole"))
    return minutes.join(whole, "cluster").select(
        "cluster", "daypart", "live_minutes", (F.col("live_minutes") / F.col("whole")).alias("share")
    )


def household_segment_profile(spark: SparkSession, data_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Per segment and attribute: the members' mean cleaned (unscaled) value, the panel mean and
    their difference, to name segments by what sets them apart.

    Member vectors are averaged per segment with MLlib's summarizer (one partial vector per
    segment and task); the segment table has one row per household and is broadcast only when
    measured small. All household rows count, repeats included.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    out = _segmentation_dir(spark, data_dir, k)
    seg = relational.prepare_dimension(spark.read.parquet(f"{out}/assignments").select(ID, "cluster"))
    hw = households(spark, data_dir)
    cols = kept_columns(spark, data_dir)
    vecs = clean.feature_array(hw, cols, ID).withColumn("_v", array_to_vector("features"))
    per_segment = vecs.join(seg, ID).groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("_v"))).alias("m"), F.count(F.lit(1)).alias("rows")
    )
    # The panel mean is one value per attribute (bounded by the table's width): a literal array.
    panel = vecs.agg(Summarizer.mean(F.col("_v")).alias("p")).first().p.toArray()
    names = F.array(*[F.lit(c) for c in cols])
    both = per_segment.withColumn("p", F.array(*[F.lit(float(x)) for x in panel]))
    z = both.select("cluster", "rows", F.posexplode(F.arrays_zip("m", "p")).alias("_i", "_z"))
    return z.select(
        "cluster", F.element_at(names, F.col("_i") + 1).alias("attribute"), "rows",
        F.col("_z.m").alias("segment_mean"), F.col("_z.p").alias("panel_mean"),
        (F.col("_z.m") - F.col("_z.p")).alias("difference"),
    )


def household_viewing_estimates(spark: SparkSession, data_dir: str, penalty: float = 1.0,
                                folds: int = 5) -> DataFrame:
    """Every household's live minutes as estimated from its scaled attributes, metered or not.

    Households are dealt into folds by their number, and each is estimated by a model of the other
    folds, so its own minutes never shape its estimate.
    """
    vectors, _ = scaled_vectors(spark, data_dir)
    minutes = typed_tunings(read_tunings(spark, data_dir)).groupBy(ID).agg(F.sum("live_mins").alias("label"))
    rows = vectors.dropDuplicates([ID]).join(minutes, ID, "left").select(
        ID, F.pmod(ID, F.lit(folds)).cast("int").alias("fold"), "label", F.col("scaled").alias("features"))
    return ridge.cross_estimates(stored(rows, "household_minutes"), folds, penalty).select(
        ID, "fold", F.col("label").alias("live_minutes"), "estimate")
