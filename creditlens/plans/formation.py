"""Weekly business applications per state with suppressed and missing counts filled in.

Small counts are suppressed at the source and some cells are blank. Summed as they are, such a state
looks weaker than it is. But regional and national totals are published too, so what is missing
is known up to how it divides between the places without a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import keys as K
from creditlens.functions import text as T
from creditlens.plans.staging import FORMATION_LEVELS

NATION = "US"


def latest_formation_counts(formation_records: DataFrame) -> DataFrame:
    """Counts of the newest pull: geo_level, place (upper case), week_id as a number, and applications.

    Records without a whole number as week are left out. One row for each place and week of a level; of
    several counts the one furthest down its file holds, and ``applications`` is null where there is none.
    """
    newest = formation_records.agg(F.max(K.census_run_date())).first()[0]
    level = F.create_map(*[F.lit(x) for pair in FORMATION_LEVELS.items() for x in pair])[K.census_stem()]
    count = T.parse_integer(F.regexp_replace("applications", ",", ""))
    week = F.trim("week_id")
    rows = (formation_records.filter(K.census_run_date() == F.lit(newest))
            .select(level.alias("geo_level"), T.upper_trim("geo").alias("place"),
                    F.when(week.rlike("^[0-9]+$"), week.try_cast("bigint")).alias("week_id"),
                    F.when(count >= 0, count).alias("applications"), "record_no")
            .filter("geo_level is not null and week_id is not null"))
    held = F.max_by("applications", F.when(F.col("applications").isNotNull(), F.col("record_no")))
    place = F.when(F.col("geo_level") == "us", F.lit(NATION)).otherwise(F.col("place")).alias("place")
    return rows.groupBy("geo_level", place, "week_id").agg(held.alias("applications"))


def share_remainders(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Completes unknown ``applications`` of places from the totals of the areas that they lie in.

    ``cells`` has a row (place, area, week_id, applications) for every place and week, ``totals`` has (area, week_id,
    total). What a total leaves after its known places is divided between the unknown ones in proportion to
    the last count each reported before, or else its first one after. They stay null where the total is
    unknown or less than the known counts, where one of them never reported, and where all proportions are 0.
    """
    by_week = Window.partitionBy("place").orderBy("week_id")
    before = F.last("applications", ignorenulls=True).over(by_week.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("applications", ignorenulls=True).over(by_week.rowsBetween(1, Window.unboundedFollowing))
    open_cell = F.col("applications").isNull()
    cells = cells.withColumn("usual", F.when(open_cell, F.coalesce(before, after)).cast("double"))
    area = Window.partitionBy("area", "week_id")
    joined = cells.join(totals, ["area", "week_id"], "left").select(
        "*", (F.col("total") - F.coalesce(F.sum("applications").over(area), F.lit(0))).alias("left_over"),
        F.sum("usual").over(area).alias("all_usual"),
        F.count_if(open_cell & F.col("usual").isNull()).over(area).alias("never_reported"))
    fits = (F.col("left_over") >= 0) & (F.col("never_reported") == 0) & (F.col("all_usual") > 0)
    share = F.when(fits, F.col("left_over") * F.col("usual") / F.col("all_usual"))
    return joined.select("place", "area", "week_id", F.coalesce(F.col("applications").cast("double"), share).alias("completed"),
                         "applications")


def completed_formation_counts(formation_records: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Applications for every state and week of the newest pull, with the status that each count has.

    ``reported`` counts are as published. ``completed`` ones add up, with the reported ones, to their region's total,
    which itself may be completed from the national one. ``unresolved`` ones are null.
    """
    counts = latest_formation_counts(formation_records)
    weeks = counts.groupBy("week_id").agg(F.max(F.col("geo_level") == "state").alias("in_state_file"))
    # one row for each state, some fifty
    regions = {r.state: r.region for r in geo_areas.groupBy(T.upper_trim("state").alias("state"))
               .agg(F.min(T.upper_trim("region")).alias("region")).collect()}

    def grid(level: str, areas: dict[str, str]) -> DataFrame:
        """Every place and week, with its count if there is one."""
        places = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(a).alias("area")) for p, a in sorted(areas.items())])
        known = counts.filter(F.col("geo_level") == level).drop("geo_level")
        return weeks.select("week_id", "in_state_file", F.inline(places)).join(known, ["place", "week_id"], "left")

    if not regions:
        return weeks.select(F.lit("").alias("state"), "week_id", F.lit(0.0).alias("applications"), F.lit("").alias("status")).limit(0)
    nation = counts.filter("geo_level = 'us'").select(F.col("place").alias("area"), "week_id", F.col("applications").alias("total"))
    totals = share_remainders(grid("region", dict.fromkeys(regions.values(), NATION)).drop("in_state_file"), nation)
    totals = totals.select(F.col("place").alias("area"), "week_id", F.col("completed").alias("total"))
    states = share_remainders(grid("state", regions).filter("in_state_file").drop("in_state_file"), totals)
    status = (F.when(F.col("applications").isNotNull(), "reported").when(F.col("completed").isNotNull(), "completed")
              .otherwise("unresolved"))
    return states.select(F.col("place").alias("state"), "week_id", F.col("completed").alias("applications"), status.alias("status"))
