"""Named queries: each takes a session and the folder holding the input tables.

Queries that must leave files behind (JSON lines, CSV, keyed tables) write
them to a fresh folder under the session's work root and return what they
wrote, read back with its declared schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortclimate.functions.dates import in_compact_range
from cohortclimate.operators import approx, cohorts, feed, profiles, readings
from cohortclimate.operators import cities
from cohortclimate.operators import distributions as dist
from cohortclimate.operators import inference, upsert
from cohortclimate.operators.classify import complete_rows
from cohortclimate.operators.comparison import compare_groups
from cohortclimate.operators.describe import summary, table_shape
from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.operators.substitutes import nearest_substitutes
from cohortclimate.operators.transforms import sqrt_measure, transform_values
from cohortclimate.plans import inputs
from cohortclimate.plans.outputs import publish, replace_json
from cohortclimate.schemas import ENRICHED_SCHEMA, FIRST_DAY, LAST_DAY, MEASURE_DIVISOR, MEASURES, POPULAR, PROFILE_ELEMENTS, PROFILE_SCHEMA, UNPOPULAR
from cohortclimate.session import new_run_dir
from cohortclimate.sources import files
from cohortclimate.sources.stations import station_line_rejects as line_rejects
from cohortclimate.sources.tables import read_table, stored
from cohortclimate.streaming.observations import add_deliveries, latest_observations

EXTRACTED_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

# Two halves of the extracted years, compared by default.
PERIODS = ((date(2015, 1, 1), date(2016, 12, 31)), (date(2017, 1, 1), date(2018, 12, 31)))


# ----------------------------------------------------------------- extraction

def write_extracted(spark: SparkSession, root: str) -> str:
    """Run extraction and replace its gzip JSON lines; returns the output folder."""
    out = new_run_dir(spark, "extract_observations")
    enriched = readings.extract_observations(inputs.feed(spark, root),
                                             inputs.station_rows(spark, root))
    files.write_json(enriched, out, compression="gzip")
    publish(spark, "extract_observations", out, EXTRACTED_SCHEMA)
    return out


def extract_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean observations enriched with station metadata, as written."""
    out = write_extracted(spark, root)
    return spark.read.schema(EXTRACTED_SCHEMA).json(out)


def read_enriched_observations(spark: SparkSession, root: str) -> DataFrame:
    """The written extraction read back with the profile jobs' declared schema."""
    return files.read_enriched_json(spark, write_extracted(spark, root))


def parse_stations(spark: SparkSession, root: str) -> DataFrame:
    """Typed station rows of the lines that parse."""
    return inputs.station_rows(spark, root)


def station_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Station-file lines that cannot be parsed, with the reason."""
    return line_rejects(read_table(spark, root, "station_lines"))


def quarantine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings extraction drops, with the first failed rule, written as their own table."""
    out = new_run_dir(spark, "quarantine_readings")
    rows = readings.quarantine_readings(inputs.feed(spark, root), inputs.station_rows(spark, root))
    rows.write.parquet(out)
    return spark.read.parquet(out)


def split_observations_by_element(spark: SparkSession, root: str) -> DataFrame:
    """Write clean observations into one folder per element; count what each holds."""
    out = write_split(spark, root)
    written = files.read_enriched_json(spark, out)
    return (written.groupBy("observation")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("station").alias("stations")))


def write_split(spark: SparkSession, root: str) -> str:
    """Write clean observations partitioned by element; returns the folder."""
    out = new_run_dir(spark, "split_observations_by_element")
    enriched = readings.extract_observations(inputs.feed(spark, root),
                                             inputs.station_rows(spark, root))
    files.write_json(enriched.withColumn("date", F.col("date").cast("string")), out,
                     compression="gzip", partition_by=["observation"])
    per_element = T.StructType([f for f in ENRICHED_SCHEMA if f.name != "observation"])
    for element in PROFILE_ELEMENTS:
        publish(spark, f"observations_{element.lower()}", f"{out}/observation={element}", per_element)
    return out


def profiles_from_element_folders(spark: SparkSession, root: str) -> DataFrame:
    """Profiles built from three per-element folders, joined on (name, station)."""
    out = write_split(spark, root)
    means = []
    for measure in MEASURES:
        element = {"avg_tmax": "TMAX", "avg_tmin": "TMIN", "avg_prcp": "PRCP"}[measure]
        # A filter on the folder name prunes like a path, and an element without rows has no folder.
        part = files.read_enriched_json(spark, out).where(F.col("observation") == element)
        mean = F.avg("value")
        if MEASURE_DIVISOR[measure] != 1:
            mean = mean / F.lit(float(MEASURE_DIVISOR[measure]))
        means.append(part.groupBy("name", "station").agg(mean.alias(measure)))
    joined = means[0].join(means[1], ["name", "station"]).join(means[2], ["name", "station"])
    return joined.select("name", "station", *MEASURES)


# ------------------------------------------------------------------- profiles

def station_element_means(spark: SparkSession, root: str) -> DataFrame:
    return profiles.station_element_means(inputs.kept(spark, root), inputs.station_rows(spark, root))


def station_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles, written as JSON lines and read back."""
    return replace_json(inputs.station_profiles(spark, root), "station_profiles", PROFILE_SCHEMA)


def station_profiles_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Profiles from the latest delivery of each reading.

    Date and element are the same for all deliveries of a reading, so other readings
    are left out at the scan; flags are judged on the latest delivery only.
    """
    wanted = in_compact_range(F.col("date"), FIRST_DAY, LAST_DAY) & F.col("observation").isin(*PROFILE_ELEMENTS)
    latest = upsert.latest_per_key(inputs.feed(spark, root).where(wanted))
    as_text = latest.withColumn("date", F.date_format("date", "yyyyMMdd"))
    kept = readings.kept_readings(as_text)
    return profiles.station_profiles(kept, inputs.station_rows(spark, root))


def station_profiles_windowed(spark: SparkSession, root: str,
                              spans: tuple[tuple[date, date], ...] = PERIODS) -> DataFrame:
    """Profiles per date span, from observations that are extracted once."""
    return profiles.span_profiles(extract_observations(spark, root), list(spans))


def cohort_seasonal_climate(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation of each measure per cohort and calendar month."""
    cycle = profiles.monthly_cycle(inputs.kept(spark, root), inputs.station_rows(spark, root),
                                   inputs.members(spark, root))
    return summary(cycle, ["cohort", "month", "measure"], digits=None)


def incomplete_stations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.incomplete_stations(inputs.kept(spark, root), inputs.station_rows(spark, root))


def pivot_daily(spark: SparkSession, root: str) -> DataFrame:
    return profiles.pivot_daily(inputs.kept(spark, root), inputs.station_rows(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profiles.station_coverage(inputs.kept(spark, root), inputs.station_rows(spark, root))


# -------------------------------------------------------------------- cohorts

def cohort_members_clean(spark: SparkSession, root: str) -> DataFrame:
    """One clean label per station; stations listed with both labels are reported to a file."""
    out = new_run_dir(spark, "cohort_members_clean")
    cohorts.conflicting_members(read_table(spark, root, "cohort_members")).write.json(f"{out}/conflicts")
    return inputs.members(spark, root)


def write_cohorts(spark: SparkSession, root: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Write each cohort's profiles to its own JSON lines folder.

    Returns the parent folder and the (rows, columns) shape of each cohort.
    """
    out = new_run_dir(spark, "cohort_profiles")
    table = inputs.cohort_profiles(spark, root).persist()
    shapes = {}
    for cohort in ("popular", "unpopular"):
        rows = table.where(F.col("cohort") == cohort).drop("cohort")
        files.write_json(rows, f"{out}/{cohort}")
        shape = table_shape(rows).collect()[0]
        shapes[cohort] = (shape["rows"], shape["columns"])
    table.unpersist()
    spark.createDataFrame([(k, r, c) for k, (r, c) in shapes.items()],
                          "cohort string, rows long, columns long").write.json(
        f"{out}/_shapes")
    for cohort in shapes:
        publish(spark, f"{cohort}_profiles", f"{out}/{cohort}", PROFILE_SCHEMA)
    return out, shapes


def cohort_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Labelled profiles with their cohort, each cohort written to its own folder."""
    out, _ = write_cohorts(spark, root)
    parts = [spark.read.schema(PROFILE_SCHEMA).json(f"{out}/{c}").withColumn("cohort", F.lit(c))
             for c in ("popular", "unpopular")]
    return parts[0].unionByName(parts[1]).select("name", "station", "cohort", *MEASURES)


def load_labelled_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Read the cohort folders back (``*.json`` only, types inferred) and stack them."""
    out, _ = write_cohorts(spark, root)
    return load_cohort_folders(spark, f"{out}/popular", f"{out}/unpopular")


def load_cohort_folders(spark: SparkSession, popular_dir: str, unpopular_dir: str) -> DataFrame:
    """Stack two cohort folders by column name with an ``is_popular`` label."""
    return (load_profile_folder(spark, popular_dir).withColumn("is_popular", F.lit(True))
            .unionByName(load_profile_folder(spark, unpopular_dir).withColumn("is_popular", F.lit(False))))


def load_profile_folder(spark: SparkSession, path: str) -> DataFrame:
    """The profiles of one folder; a column that no file has is null."""
    df = files.read_json_directory(spark, path)
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in PROFILE_SCHEMA])


def unlabelled_profiles(spark: SparkSession, root: str) -> DataFrame:
    return inputs.unlabelled_profiles(spark, root)


def random_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A seeded random cohort, written as JSON lines."""
    return replace_json(inputs.random_profiles(spark, root), "random_profiles", PROFILE_SCHEMA)


def unmatched_members(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.unmatched_members(read_table(spark, root, "cohort_members"),
                                     inputs.station_rows(spark, root),
                                     inputs.station_profiles(spark, root))


def stations_by_country(spark: SparkSession, root: str) -> DataFrame:
    return feed.stations_by_country(inputs.station_rows(spark, root), inputs.members(spark, root),
                                    read_table(spark, root, "country_codes"))


# ------------------------------------------------------------- describe, plots

def describe_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return summary(inputs.cohort_long(spark, root), ["cohort", "measure"])


def describe_random_cohort(spark: SparkSession, root: str) -> DataFrame:
    return summary(inputs.random_long(spark, root), ["measure"])


def histogram_cohort(spark: SparkSession, root: str) -> DataFrame:
    return dist.histogram(inputs.cohort_long(spark, root), ["cohort", "measure"], 10)


def random_bins():
    """30 bins for the temperatures of the random cohort, 10 for precipitation."""
    return F.when(F.col("measure").isin("avg_tmax", "avg_tmin"), 30).otherwise(10)


def histogram_random(spark: SparkSession, root: str) -> DataFrame:
    return dist.histogram(inputs.random_long(spark, root), ["measure"], random_bins())


def _labelled_long(spark: SparkSession, root: str) -> DataFrame:
    return inputs.cohort_long(spark, root).select(
        "name", "station", (F.col("cohort") == "popular").alias("is_popular"), "measure", "value")


def histogram_shared(spark: SparkSession, root: str) -> DataFrame:
    return dist.histogram(_labelled_long(spark, root), ["measure", "is_popular"], 20,
                          range_groups=["measure"])


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return dist.kernel_density(_labelled_long(spark, root), ["measure", "is_popular"], ["measure"])


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    return dist.box_summary(inputs.cohort_long(spark, root), ["cohort", "measure"])


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    return (dist.box_outliers(inputs.cohort_long(spark, root), ["cohort", "measure"])
            .select("cohort", "measure", "name", "station", "value"))


def transform_measures(spark: SparkSession, root: str) -> DataFrame:
    return transform_values(inputs.cohort_long(spark, root)).select(
        "name", "station", "cohort", "measure", "value", "ln_value", "sqrt_value", "exp_value",
        "square_value")


# ------------------------------------------------------------------ inference

def _staged(long: DataFrame) -> DataFrame:
    """Raw values under stage 'raw' and square-rooted precipitation under 'transformed'."""
    return (long.withColumn("stage", F.lit("raw"))
            .unionByName(sqrt_measure(long).withColumn("stage", F.lit("transformed"))))


def _with_combined(long: DataFrame) -> DataFrame:
    return long.unionByName(long.withColumn("cohort", F.lit("combined")))


def normality_test(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(_with_combined(inputs.cohort_long(spark, root)))
    return inference.normality(staged, ["stage", "cohort", "measure"]).select(
        "stage", "cohort", "measure", "n", "z1", "z2", "statistic", "p_value", "verdict")


def normality_random(spark: SparkSession, root: str) -> DataFrame:
    return inference.normality(inputs.random_long(spark, root), ["measure"]).select(
        "measure", "n", "z1", "z2", "statistic", "p_value", "verdict")


def levene_test(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(inputs.cohort_long(spark, root))
    return inference.levene(staged, ["stage", "measure"], "cohort").select(
        "stage", "measure", "n", "statistic", "df1", "df2", "p_value", "verdict")


def t_test(spark: SparkSession, root: str) -> DataFrame:
    staged = _staged(inputs.cohort_long(spark, root))
    return inference.t_test(staged, ["stage", "measure"], F.col("cohort") == "popular").select(
        "stage", "measure", "n", "statistic", "df1", "p_value", "verdict")


def cohort_difference_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% confidence interval of popular minus unpopular, per stage and measure."""
    staged = _staged(inputs.cohort_long(spark, root))
    return inference.difference_intervals(staged, ["stage", "measure"], F.col("cohort") == "popular")


def compare_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Whether popular and unpopular places differ, by the test that suits each measure: three rows."""
    values = stored(sqrt_measure(inputs.cohort_long(spark, root)), "compared_values")
    found = compare_groups(values, ["measure"], "cohort", POPULAR, UNPOPULAR)
    every = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("n1", F.lit(0)).alias("n1"), F.coalesce("n2", F.lit(0)).alias("n2"),
        F.coalesce("test", F.lit("rank_sum")).alias("test"), "statistic", "p_value", "verdict")


def infer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """All test results in one table: normality, Levene and t-test rows."""
    return all_tests(inputs.cohort_long(spark, root))


def all_tests(long: DataFrame) -> DataFrame:
    """Results of every test on cohort, measure and value, one row per test."""
    staged = _staged(long)
    norm = (inference.normality(_staged(_with_combined(long)), ["stage", "cohort", "measure"])
            .select(F.lit("normality").alias("test"), "stage", "cohort", "measure", "n",
                    "statistic", F.lit(None).cast("double").alias("df1"),
                    F.lit(None).cast("double").alias("df2"), "p_value", "verdict"))
    lev = (inference.levene(staged, ["stage", "measure"], "cohort")
           .select(F.lit("levene").alias("test"), "stage",
                   F.lit(None).cast("string").alias("cohort"), "measure", "n", "statistic",
                   "df1", "df2", "p_value", "verdict"))
    tt = (inference.t_test(staged, ["stage", "measure"], F.col("cohort") == "popular")
          .select(F.lit("t").alias("test"), "stage", F.lit(None).cast("string").alias("cohort"),
                  "measure", "n", "statistic", "df1", F.lit(None).cast("double").alias("df2"),
                  "p_value", "verdict"))
    return norm.unionByName(lev).unionByName(tt)


# ----------------------------------------------------------------- raw feed

def element_overview(spark: SparkSession, root: str) -> DataFrame:
    return feed.element_overview(inputs.feed(spark, root), read_table(spark, root, "element_units"))


def reading_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return feed.reading_quality_summary(inputs.feed(spark, root), inputs.station_rows(spark, root))


def conflicting_revisions(spark: SparkSession, root: str) -> DataFrame:
    return feed.conflicting_revisions(inputs.feed(spark, root))


def late_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_reading_counts(inputs.feed(spark, root))


def late_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_share_by_month(inputs.feed(spark, root))


def suspect_observations(spark: SparkSession, root: str) -> DataFrame:
    """Readings that pass extraction but cannot be right, with the reason."""
    return feed.suspect_readings(inputs.feed(spark, root), inputs.station_rows(spark, root))


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    """Add the feed to a stored keyed table and return the latest delivery of every reading."""
    table = new_run_dir(spark, "upsert_observations")
    add_deliveries(inputs.feed(spark, root), table)
    return latest_observations(spark, table)


def approx_reading_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of individual readings per cohort and element."""
    enriched = readings.extract_observations(inputs.feed(spark, root),
                                             inputs.station_rows(spark, root))
    labels = bounded_broadcast(inputs.members(spark, root).select("station", "cohort"))
    x = F.when(F.col("observation").isin("TMAX", "TMIN"), F.col("value") / 10.0) \
        .otherwise(F.col("value").cast("double"))
    rows = enriched.join(labels, "station", "inner").withColumn("x", x)
    return approx.approx_quantiles(rows, ["cohort", "observation"], "x",
                                   {"q1": 0.25, "median": 0.5, "q3": 0.75})


def approx_station_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per station and element.

    Extraction rows repeat a reading once per station row of its id; that
    multiplies every count of a group by the same factor and leaves the
    quantiles unchanged, so the sketch runs on readings of known stations.
    """
    stations = inputs.station_rows(spark, root)
    known = readings.kept_readings(inputs.feed(spark, root)).join(
        bounded_broadcast(stations.groupBy("station").agg(
            F.count(F.lit(1)).alias("copies"))), "station", "inner")
    q = approx.approx_quantiles(known, ["station", "observation", "copies"], "value",
                                {"p50": 0.5, "p90": 0.9})
    return q.select("station", "observation", (F.col("n") * F.col("copies")).alias("n"),
                    F.col("p50").cast("int").alias("p50"), F.col("p90").cast("int").alias("p90"))


def approx_stations_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_stations_per_day(inputs.feed(spark, root))


# -------------------------------------------------------------------- ranking


def cohort_substitutes(spark: SparkSession, root: str) -> DataFrame:
    """For each labelled station without complete climate data, the nearest unlisted one that has it."""
    stations = stored(inputs.station_rows(spark, root).select("station", "latitude", "longitude"), "stations")
    complete = stored(complete_rows(inputs.station_profiles(spark, root)).select("station").distinct(), "complete")
    gaps = (inputs.members(spark, root).select("station", "cohort")
            .join(stations, "station", "left_semi").join(complete, "station", "left_anti"))
    listed = read_table(spark, root, "cohort_members").select("station")
    return nearest_substitutes(gaps, complete.join(listed, "station", "left_anti"), stations)
