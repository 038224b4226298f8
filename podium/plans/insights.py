"""Further questions over the clean medal records.

These extend the eight KPIs: estimates that avoid exact distinct counts,
per-group leaders, medal tables, careers and games-over-games changes.
Windows only ever run over tables already aggregated to (country, year),
(country, athlete) or country grain, never over the raw records, so a hot
country or year cannot pile the records of a large group into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.grouping import global_rank, top_n_per_group
from podium.plans.kpis import country_year_totals, row_count
from podium.session import checkpoint_dir

# Relative standard deviation asked of the distinct-count sketch. At 1% the
# estimate stays well inside a 5% error band for every group.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentile (rank error about 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def approx_distinct_athletes(m: DataFrame, key: str) -> DataFrame:
    """Estimated number of distinct athlete names per ``key`` (HyperLogLog++ sketch)."""
    estimate = F.approx_count_distinct("athlete", DISTINCT_RSD).cast("double")
    return m.groupBy(key).agg(estimate.alias("approx_athletes"))


def approx_distinct_athletes_per_sport(m: DataFrame) -> DataFrame:
    return approx_distinct_athletes(m, "sport")


def approx_distinct_athletes_per_country(m: DataFrame) -> DataFrame:
    return approx_distinct_athletes(m, "country")


def approx_young_gold_athletes(m: DataFrame, under: int = 20) -> DataFrame:
    """Estimated distinct athlete names with a gold below age ``under``; one row, 0 when none."""
    young = m.where((F.col("age") < under) & (F.col("gold") >= 1))
    estimate = F.approx_count_distinct("athlete", DISTINCT_RSD).cast("double")
    return young.agg(estimate.alias("approx_athlete_count"))


def approx_median_age_by_sport(m: DataFrame) -> DataFrame:
    """Approximate lower median age of gold-winning records per sport."""
    gold = m.where(F.col("gold") >= 1)
    median = F.percentile_approx("age", 0.5, PERCENTILE_ACCURACY).cast("double")
    return gold.groupBy("sport").agg(median.alias("median_age"))


def top_country_per_sport_year(m: DataFrame) -> DataFrame:
    """For each (lower-cased sport, year), the country with the largest summed total.

    Ties go to the smallest country. Sums are aggregated first, so the
    ranking window sees one row per (sport, year, country).
    """
    sums = m.groupBy(F.lower("sport").alias("sport"), "year", "country").agg(F.sum("total").alias("total_medals"))
    leaders = top_n_per_group(sums, ["sport", "year"], [F.desc("total_medals"), F.asc("country")], 1, "_position")
    return leaders.select("sport", "year", "country", "total_medals")


def medal_table_by_country(m: DataFrame) -> DataFrame:
    """All-time gold, silver, bronze and total per country, placed by gold, then silver, then bronze.

    Countries equal in all three share a place. The place is a global rank
    computed range partition by range partition, so no single task has to
    hold the whole table.
    """
    sums = m.groupBy("country").agg(
        F.sum("gold").alias("gold"),
        F.sum("silver").alias("silver"),
        F.sum("bronze").alias("bronze"),
        F.sum("total").alias("total"),
    )
    standing = [F.desc("gold"), F.desc("silver"), F.desc("bronze")]
    placed = global_rank(sums, standing, "place")
    return placed.select("country", "gold", "silver", "bronze", "total", F.col("place").cast("int")).orderBy("place", "country")


def athlete_career_summary(m: DataFrame) -> DataFrame:
    """Per athlete name: first and last games, games and sports entered, records, golds and medals.

    Distinct games and sports are counted as the sizes of per-athlete sets.
    A name's sets hold at most one entry per games year or sport, and they
    merge map-side, so a name shared by many records stays small before the
    shuffle; two exact distinct counts would instead expand every row into
    one copy per distinct column.
    """
    return m.groupBy("athlete").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.size(F.collect_set("year")).cast("long").alias("games"),
        F.size(F.collect_set("sport")).cast("long").alias("sports"),
        row_count().alias("records"),
        F.sum("gold").alias("gold"),
        F.sum("total").alias("total"),
    )


def multi_sport_gold_athletes(m: DataFrame) -> DataFrame:
    """Athletes with golds in two or more sports (sports compared lower-cased).

    Golds are first summed per (athlete, sport), so each athlete's list holds
    at most one entry per sport.
    """
    per_sport = (
        m.where(F.col("gold") >= 1)
        .groupBy("athlete", F.lower("sport").alias("sport"))
        .agg(F.sum("gold").alias("gold"))
    )
    per_athlete = per_sport.groupBy("athlete").agg(
        F.sort_array(F.collect_list("sport")).alias("sports"),
        F.sum("gold").alias("gold"),
        row_count().alias("n_sports"),
    )
    return per_athlete.where(F.col("n_sports") >= 2).select("athlete", "sports", "gold")


def age_extremes_per_sport(m: DataFrame) -> DataFrame:
    """Youngest and oldest medal-winning age per sport, with the number of medal-winning records."""
    medal = m.where(F.col("total") >= 1)
    return medal.groupBy("sport").agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), row_count().alias("medal_rows")
    )


def medals_by_age(m: DataFrame) -> DataFrame:
    """Records, gold-winning records and medal-winning records at each age."""
    return m.groupBy("age").agg(
        row_count().alias("records"),
        F.count_if(F.col("gold") >= 1).alias("gold_rows"),
        F.count_if(F.col("total") >= 1).alias("medal_rows"),
    )


def sport_participation_by_year(m: DataFrame) -> DataFrame:
    """Records and medal-winning records per (sport, year)."""
    return m.groupBy("sport", "year").agg(
        row_count().alias("athlete_count"), F.count_if(F.col("total") >= 1).alias("medal_rows")
    )


def country_medal_change(m: DataFrame) -> DataFrame:
    """Each country's medal total at a games against its previous games."""
    totals = country_year_totals(m)
    history = Window.partitionBy("country").orderBy("year")
    return totals.select(
        "country",
        "year",
        "total_medals",
        F.lag("year").over(history).alias("prev_year"),
        F.lag("total_medals").over(history).alias("prev_total"),
    ).withColumn("change", F.col("total_medals") - F.col("prev_total"))


def running_medal_totals_by_country(m: DataFrame) -> DataFrame:
    """Each country's cumulative medal total through each of its games."""
    totals = country_year_totals(m)
    upto = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("running_total", F.sum("total_medals").over(upto))


def top_athletes_per_country(m: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` athletes with the most golds for each country, numbered 1..n."""
    sums = m.groupBy("country", "athlete").agg(F.sum("gold").alias("total_gold"))
    top = top_n_per_group(sums, ["country"], [F.desc("total_gold"), F.asc("athlete")], n, "position")
    return top.select("country", "position", "athlete", "total_gold")


def gold_share_by_country_year(m: DataFrame) -> DataFrame:
    """Each country's share of the golds awarded at each games; NULL when a games has none."""
    golds = m.groupBy("country", "year").agg(F.sum("gold").alias("gold"))
    year_gold = F.sum("gold").over(Window.partitionBy("year"))
    share = F.when(year_gold != 0, F.col("gold") / year_gold)
    return golds.withColumn("share", share.cast("double"))


def sport_name_variants(m: DataFrame) -> DataFrame:
    """Sports delivered under several spellings that differ only in case."""
    spellings = m.groupBy(F.lower("sport").alias("sport_key"), "sport").agg(row_count().alias("n"))
    groups = spellings.groupBy("sport_key").agg(
        F.sort_array(F.collect_list("sport")).alias("variants"),
        F.sum("n").alias("records"),
        row_count().alias("n_variants"),
    )
    return groups.where(F.col("n_variants") >= 2).select("sport_key", "variants", "records")


def medal_summary_cube(m: DataFrame) -> DataFrame:
    """Records, athletes and medals per (country, year, sport), with every subtotal; a pooled column is NULL.

    Athletes are counted exactly. The records of a name are brought together
    once and ordered, so that the first one of each pool shows: counting
    athletes is then counting first records, which adds up like the medals.
    What is pooled are the sums per country, games and sport, not the records.
    No records give no rows.
    """
    keys = ["country", "year", "sport"]
    rows, first = m.select(*keys, "athlete", "gold", "total"), {}
    # Each pool's columns lead one of these orders.
    for order in (keys, ["year", "sport"], ["sport", "country"]):
        last = f"_last_{order[0]}"
        rows = rows.withColumn(last, F.lag(F.struct(*order)).over(Window.partitionBy("athlete").orderBy(*order)))
        for size in range(len(order) + 1):
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{last}.{c}")) for c in order[:size]], F.col(last).isNotNull())
            first.setdefault(frozenset(order[:size]), F.count_if(~same))
    counted = {pool: f"_first_{i}" for i, pool in enumerate(first)}
    sums = {
        "records": row_count(),
        "medal_records": F.count_if(F.col("total") >= 1),
        "total_gold": F.sum("gold"),
        "total_medals": F.sum("total"),
    } | {counted[pool]: n for pool, n in first.items()}
    cells = rows.groupBy(*keys).agg(*(value.alias(name) for name, value in sums.items()))
    cube = cells.cube(*keys).agg(*(F.grouping(c).alias(f"_all_{c}") for c in keys), *(F.sum(name).alias(name) for name in sums))
    pooled = lambda pool: reduce(and_, [F.col(f"_all_{c}") == int(c not in pool) for c in keys])
    athletes = F.coalesce(*(F.when(pooled(pool), F.col(name)) for pool, name in counted.items()))
    return cube.select(*keys, "records", "medal_records", athletes.alias("athletes"), "total_gold", "total_medals")


def resolve_athletes(m: DataFrame, row_keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """The person behind every record: different people of one name and country are told apart by birth year.

    A record gives its athlete's birth year within one, as a birthday may fall
    before or after the games. Birth years of a name and country that follow
    each other by at most one belong to one person, named by the smallest.

    The windows see each birth year once, however many records it has. The
    records are stored first, so the lines are parsed once.
    """
    checkpoint_dir(m.sparkSession)
    name, born = ["athlete", "country"], F.col("year").cast("long") - F.col("age")
    rows = m.select(*row_keys, *name, born.alias("_born")).checkpoint()
    by_birth = Window.partitionBy(*name).orderBy("_born")
    near = F.col("_born") - F.lag("_born").over(by_birth) <= 1
    years = rows.select(*name, "_born").distinct().withColumn("_first", F.when(near, None).otherwise(F.col("_born")))
    people = years.select(*name, "_born", F.max("_first").over(by_birth).alias("person_birth_year"))
    return rows.join(people, [*name, "_born"]).select(*row_keys, *name, "person_birth_year")
