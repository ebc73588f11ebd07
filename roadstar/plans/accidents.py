"""Accident shards and gazetteer: merge, deduplicate, project and split into parts.

Accident ids repeat across shards (copies), within a shard (exact repeats) and
as later corrections. Deduplication keeps one row per id by a fixed rule: the
row of the first region in Central, Eastern, Mountain, Pacific order, then the
row that sorts first by the remaining columns, nulls last. The gazetteer is
deduplicated per zip code the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar import REGIONS
from roadstar.functions.timecols import epoch_seconds
from roadstar.operators.dedup import keep_first_full_row, rank_of
from roadstar.operators.parts import at_start, explode_slots, slot_starts
from roadstar.schemas import ACCIDENT_COLUMNS, PART_COLUMNS
from roadstar.sources.inputs import read_accident_reports, read_zip_places

GRAINS = ("start", "slots")
ZIP4_PATTERN = r"^\d{5}-\d{4}$"


def dedup_accidents(reports: DataFrame) -> DataFrame:
    """One row per accident id, chosen by region order and then by the other columns."""
    return keep_first_full_row(reports, ["id"], lead=[rank_of(F.col("region"), REGIONS)])


def dedup_zips(zips: DataFrame) -> DataFrame:
    """One gazetteer row per zip code, chosen by region order and then by the other columns."""
    return keep_first_full_row(zips, ["zipcode"], lead=[rank_of(F.col("region"), REGIONS)])


def flag(name: str):
    """A boolean column with null read as false."""
    return F.coalesce(F.col(name), F.lit(False))


def project_accidents(accidents: DataFrame) -> DataFrame:
    """The columns the warehouse uses, with null defaults and the intersection flag.

    Null severity and distance become 0 and 0.0, null flags false, so sums are
    never null and no fact has a null flag.
    """
    return accidents.select(
        "id",
        F.coalesce(F.col("severity"), F.lit(0)).alias("severity"),
        "start_time",
        "end_time",
        F.coalesce(F.col("distance_mi"), F.lit(0.0)).alias("distance"),
        "street",
        "zipcode",
        F.col("airport_code").alias("airport"),
        (flag("crossing") | flag("roundabout")).alias("is_intersection"),
        flag("traffic_signal").alias("is_traffic_signal"),
        "sunrise_sunset",
        "civil_twilight",
    )


def make_parts(projected: DataFrame, grain: str) -> DataFrame:
    """Accident parts at a grain: 'start' (one at the start second) or 'slots' (3-hour slots)."""
    if grain == "start":
        parts = at_start(projected, "start_time")
    elif grain == "slots":
        parts = explode_slots(projected, "start_time", "end_time")
    else:
        raise ValueError(f"grain must be one of {GRAINS}")
    return parts.select(*PART_COLUMNS)


def part_seconds(projected: DataFrame, grain: str) -> DataFrame:
    """(airport, time) of the parts at a grain, with times as epoch seconds."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    times = F.explode(slot_starts("start_time", "end_time")) if grain == "slots" else epoch_seconds(F.col("start_time"))
    return projected.select("airport", times.alias("time"))


def accidents_for(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Deduplicated accidents of the chosen regions."""
    return dedup_accidents(read_accident_reports(spark, source_dir, regions))


def projected_for(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Deduplicated, projected accidents of the chosen regions."""
    return project_accidents(accidents_for(spark, source_dir, regions))


def parts_for(spark: SparkSession, source_dir: str, grain: str,
              regions: Iterable[str] = REGIONS) -> DataFrame:
    """Parts of the deduplicated accidents of the chosen regions."""
    return make_parts(projected_for(spark, source_dir, regions), grain)


def zips_for(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated gazetteer (all regions: it is one table for the whole data set)."""
    return dedup_zips(read_zip_places(spark, source_dir))


def join_geography(accidents: DataFrame, zips: DataFrame) -> DataFrame:
    """Accidents with city, county and state of their zip code; unknown zips drop out."""
    geo = zips.select("zipcode", "city", "county", "state")
    return accidents.select("id", "zipcode", "street").join(geo, "zipcode") \
        .select("id", "zipcode", "street", "city", "county", "state")


def duplicate_conflicts(reports: DataFrame) -> DataFrame:
    """Ids whose copies disagree on any column but region, with copies, variants and regions."""
    value_cols = [c for c in ACCIDENT_COLUMNS if c != "id"]
    variants = reports.groupBy("id", *value_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("region").alias("_regions"))
    per_id = variants.groupBy("id").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_regions")))).alias("regions"),
    )
    return per_id.where(F.col("variants") >= 2) \
        .select("id", F.col("copies").cast("long"), F.col("variants").cast("long"), "regions")


def region_overlap(reports: DataFrame) -> DataFrame:
    """Per region: rows, distinct ids, ids also in another region, and ids dedup keeps from it."""
    per_region_id = reports.groupBy("region", "id").agg(F.count(F.lit(1)).alias("_rows"))
    spread = per_region_id.groupBy("id").agg(F.count(F.lit(1)).alias("_nregions"))
    kept = dedup_accidents(reports).groupBy("region").agg(F.count(F.lit(1)).alias("kept_ids"))
    stats = per_region_id.join(spread, "id").groupBy("region").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("_nregions") > 1, True)).alias("shared_ids"),
    )
    return stats.join(kept, "region", "left").select(
        "region", F.col("rows").cast("long"), F.col("distinct_ids").cast("long"),
        F.col("shared_ids").cast("long"), F.coalesce("kept_ids", F.lit(0)).cast("long").alias("kept_ids"))


def unmatched_zipcodes(accidents: DataFrame, zip_rows: DataFrame) -> DataFrame:
    """Accident zip codes absent from the gazetteer, with the accidents each loses."""
    known = zip_rows.select("zipcode").distinct()
    per_zip = accidents.where(F.col("zipcode").isNotNull()) \
        .groupBy("zipcode").agg(F.count(F.lit(1)).alias("accidents"))
    return per_zip.join(known, "zipcode", "left_anti").select(
        "zipcode", "accidents", F.col("zipcode").rlike(ZIP4_PATTERN).alias("is_zip4"))


def part_weights(slot_parts: DataFrame) -> DataFrame:
    """Per accident with slot parts: the number of slots and the weight of each part."""
    return slot_parts.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("slots")) \
        .select("id", "slots", (F.lit(1.0) / F.col("slots")).alias("weight"))


# Jobs over a source folder -------------------------------------------------

def accident_files_read(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Every accident report of the chosen regions with the declared schema."""
    return read_accident_reports(spark, source_dir, regions)


def zip_files_read(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Every gazetteer row of the chosen regions as text."""
    return read_zip_places(spark, source_dir, regions)


def accident_dedup(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """One row per accident id."""
    return accidents_for(spark, source_dir, regions)


def zip_dedup(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """One gazetteer row per zip code."""
    return dedup_zips(read_zip_places(spark, source_dir, regions))


def accident_projection(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Deduplicated accidents narrowed to the warehouse columns."""
    return projected_for(spark, source_dir, regions)


def duplicate_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident ids whose copies disagree."""
    return duplicate_conflicts(read_accident_reports(spark, source_dir))


def region_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-shard row, id, shared-id and kept-id counts."""
    return region_overlap(read_accident_reports(spark, source_dir))


def zip_geography_join(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Deduplicated accidents with the gazetteer's city, county and state."""
    return join_geography(accidents_for(spark, source_dir, regions), zips_for(spark, source_dir))


def unmatched_zipcodes_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Accident zip codes missing from the gazetteer."""
    return unmatched_zipcodes(accidents_for(spark, source_dir, regions), read_zip_places(spark, source_dir))


def slot_parts(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """One part per 3-hour slot of each accident, weighted 1/n."""
    return parts_for(spark, source_dir, "slots", regions)


def start_parts(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """One part per accident at its start second, weight 1."""
    return parts_for(spark, source_dir, "start", regions)


def part_weights_job(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Slots per accident and the weight of each part."""
    return part_weights(parts_for(spark, source_dir, "slots", regions))


def part_count(spark: SparkSession, source_dir: str, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Number of parts at each grain."""
    projected = projected_for(spark, source_dir, regions)
    counts = [
        make_parts(projected, g).agg(F.count(F.lit(1)).alias("parts")).select(F.lit(g).alias("grain"), "parts")
        for g in GRAINS
    ]
    return counts[0].unionByName(counts[1])
