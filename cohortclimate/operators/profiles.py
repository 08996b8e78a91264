"""Per-station reductions of clean observations.

Clean observations are readings joined to station rows, so a reading of an id
with two station rows appears twice. Rather than join every reading and then
aggregate, each function here first reduces readings per station id (one
shuffle, combined map-side, so a very busy station costs one partial row per
task), then joins the small result to the station rows and sums again per
(name, station). Sums and counts scale with the join multiplicity, so means
and row counts equal those over the joined rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.operators.joins import bounded_broadcast
from cohortclimate.schemas import MEASURE_DIVISOR, MEASURE_ELEMENT, MEASURES, PRCP, TMAX, TMIN


def element_totals(kept: DataFrame) -> DataFrame:
    """(station, observation) with rows, n_values and total of the values."""
    return (kept.groupBy("station", "observation")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("value").alias("n_values"),
                 F.sum("value").alias("total")))


def _named_totals(totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Totals per (name, station, observation)."""
    names = bounded_broadcast(stations.select("station", "name"))
    return (totals.join(names, "station", "inner")
            .groupBy("name", "station", "observation")
            .agg(F.sum("rows").alias("rows"), F.sum("n_values").alias("n_values"),
                 F.sum("total").alias("total")))


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def station_element_means(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean raw value of each element per (name, station).

    ``rows`` counts clean observation rows, repeats and nulls included;
    ``n_values`` the non-null ones; ``mean_value`` is in raw units.
    """
    return (_named_totals(element_totals(kept), stations)
            .select("name", "station", "observation", "rows", "n_values",
                    _mean(F.col("total"), F.col("n_values")).alias("mean_value")))


def _element_wide(element_sums: DataFrame, stations: DataFrame) -> DataFrame:
    totals = _named_totals(element_sums, stations)
    aggs = []
    for element in (TMAX, TMIN, PRCP):
        tag = element.lower()
        is_el = F.col("observation") == element
        aggs += [F.coalesce(F.sum(F.when(is_el, F.col("rows"))), F.lit(0)).alias(f"{tag}_rows"),
                 F.sum(F.when(is_el, F.col("n_values"))).alias(f"{tag}_n"),
                 F.sum(F.when(is_el, F.col("total"))).alias(f"{tag}_total")]
    return totals.groupBy("name", "station").agg(*aggs)


def station_profiles(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """One climate profile per (name, station) with rows of all three elements.

    ``avg_tmax`` and ``avg_tmin`` are mean temperatures in degrees C,
    ``avg_prcp`` the mean precipitation in tenths of mm; a mean over no
    non-null value is null. Every row counts, so each day weighs by its rows.
    """
    return profiles_from_totals(element_totals(kept), stations)


def profiles_from_totals(totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Profiles as in ``station_profiles``, from counts and sums as in ``element_totals``."""
    wide = _element_wide(totals, stations)
    complete = (F.col("tmax_rows") > 0) & (F.col("tmin_rows") > 0) & (F.col("prcp_rows") > 0)
    cols = []
    for measure in MEASURES:
        tag = MEASURE_ELEMENT[measure].lower()
        mean = _mean(F.col(f"{tag}_total"), F.col(f"{tag}_n"))
        divisor = MEASURE_DIVISOR[measure]
        cols.append((mean / F.lit(float(divisor)) if divisor != 1 else mean).alias(measure))
    return wide.where(complete).select("name", "station", *cols)


def incomplete_stations(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """(name, station) pairs with rows of some but not all three elements."""
    wide = _element_wide(element_totals(kept), stations)
    present = sum((F.col(f"{e.lower()}_rows") > 0).cast("int") for e in (TMAX, TMIN, PRCP))
    return (wide.where((present >= 1) & (present < 3))
            .select("name", "station", "tmax_rows", "tmin_rows", "prcp_rows"))


def pivot_daily(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (station, date) with the day's smallest TMAX, TMIN and PRCP value.

    Only known stations count; station names do not add rows, so the station
    side is reduced to its distinct ids and joined as a semi join. ``min``
    instead of ``first`` keeps the result independent of row order.
    """
    ids = bounded_broadcast(stations.select("station").distinct())
    known = kept.join(ids, "station", "left_semi")
    return (known.groupBy("station", "date")
            .agg(*[F.min(F.when(F.col("observation") == e, F.col("value"))).alias(e.lower())
                   for e in (TMAX, TMIN, PRCP)]))


def station_coverage(kept: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (station, observation, year): rows, days with a non-null value, share of the year.

    Rows count clean observation rows, so they scale with the number of
    station rows of the id. Distinct days come from a first aggregation per
    day, which avoids a distinct aggregate.
    """
    per_day = (kept.groupBy("station", "observation", "date")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.max(F.col("value").isNotNull().cast("int")).alias("has_value")))
    per_year = (per_day.groupBy("station", "observation", F.year("date").alias("year"))
                .agg(F.sum("rows").alias("rows"), F.sum("has_value").alias("days")))
    copies = bounded_broadcast(stations.groupBy("station").agg(F.count(F.lit(1)).alias("copies")))
    year_days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                           F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return (per_year.join(copies, "station", "inner")
            .select("station", "observation", F.col("year").cast("int").alias("year"),
                    (F.col("rows") * F.col("copies")).alias("rows"),
                    F.col("days").cast("long").alias("days"),
                    (F.col("days") / year_days).alias("share")))


def span_profiles(observations: DataFrame, spans: list[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Profiles as in ``station_profiles``, one per date span that has all three elements.

    ``observations`` are extracted rows, ``spans`` their first and last days,
    which may overlap.
    """
    ends = F.array(*[F.struct(F.lit(first).alias("span_start"), F.lit(last).alias("span_end"))
                     for first, last in spans])
    inside = (observations.select("name", "station", "observation", "value", "date", F.explode(ends).alias("span"))
              .where(F.col("date").between(F.col("span.span_start"), F.col("span.span_end")))
              .select("span.*", "name", "station", "observation", "value"))
    keys = ["span_start", "span_end", "name", "station"]
    rows, means = [], []
    for measure in MEASURES:
        is_element = F.col("observation") == MEASURE_ELEMENT[measure]
        rows.append(F.count(F.when(is_element, 1)).alias(f"{measure}_rows"))
        means.append((F.avg(F.when(is_element, F.col("value"))) / MEASURE_DIVISOR[measure]).alias(measure))
    complete = F.least(*[f"{measure}_rows" for measure in MEASURES]) > 0
    return inside.groupBy(*keys).agg(*rows, *means).where(complete).select(*keys, *MEASURES)


def monthly_cycle(kept: DataFrame, stations: DataFrame, members: DataFrame) -> DataFrame:
    """Mean of each measure per labelled (name, station) and calendar month, all years together.

    Only stations with a profile count. Columns: name, station, cohort, month,
    measure, value.
    """
    monthly = (kept.groupBy("station", "observation", F.month("date").alias("month"))
               .agg(F.avg("value").alias("mean")))
    # At most 36 rows per station, so a station's elements can be looked at together.
    elements = F.size(F.collect_set("observation").over(Window.partitionBy("station")))
    profiled = monthly.withColumn("elements", elements).where(F.col("elements") == len(MEASURES))
    labels = stations.select("name", "station").distinct().join(
        bounded_broadcast(members.select("station", "cohort")), "station")
    measure, divisor = F.lit(None), F.lit(None)
    for name, element in MEASURE_ELEMENT.items():
        measure = F.when(F.col("observation") == element, name).otherwise(measure)
        divisor = F.when(F.col("observation") == element, float(MEASURE_DIVISOR[name])).otherwise(divisor)
    return profiled.where("mean is not null").join(bounded_broadcast(labels), "station").select(
        "name", "station", "cohort", "month", measure.alias("measure"), (F.col("mean") / divisor).alias("value"))
