"""Postings placed on a map: one city for each, by its name and state together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import strip_outer
from jobmart.vocab import FALLBACK_LABEL

PLACE = ("citykey", "cityname", "stateabbrev", "lat", "lon", "city_pop2019")


def compared(name: Column) -> Column:
    """A name as places compare it: without case and outer white space."""
    return F.lower(strip_outer(name))


def city_and_state(location: Column) -> tuple[Column, Column]:
    """What a location names: the part before the last comma's, and the last part; NULL if there is none."""
    parts = F.split(location, ",")
    several = F.size(parts) > 1
    state = compared(F.try_element_at(parts, F.lit(-1)))
    city = compared(F.try_element_at(parts, F.when(several, -2).otherwise(-1)))
    return city, F.when(several & (state != ""), state)


def _first_place() -> Column:
    """The group's first city by the order of PLACE, NULLs last."""
    return F.min(F.struct(*[x for c in PLACE for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))


def gazetteer(cities: DataFrame) -> DataFrame:
    """The city that each name stands for: city, state (NULL where none is given) and place.

    A state is known by its abbreviation and its name. A name alone stands for a city only if
    all cities of that name lie in one state.
    """
    named = cities.withColumn("city", compared(F.col("cityname"))).where("city is not null")
    states = F.array(compared(F.col("stateabbrev")), compared(F.col("statename")))
    stated = named.withColumn("state", F.explode(states)).where("state is not null").groupBy("city", "state").agg(
        _first_place().alias("place"))
    # A struct counts even where the abbreviation in it is NULL.
    one_state = F.count_distinct(F.struct(compared(F.col("stateabbrev")))) == 1
    alone = named.groupBy("city").agg(_first_place().alias("place"), one_state.alias("clear")).where("clear")
    return stated.union(alone.select("city", F.lit(None).cast("string"), "place"))


def locate_postings(postings: DataFrame, cities: DataFrame) -> DataFrame:
    """Postings, salaried ones and their mean salary per city, with its coordinates.

    ``postings`` has joblocation and averagesalary. Each posting counts in exactly one row:
    those whose location names no known city count for the ``Other / Unknown`` city, or in a
    row of NULLs where the dimension lacks it. Locations are summed up before they meet the
    cities, so a place that holds most postings is one row a task.
    """
    sums = {"postings": F.count(F.lit(1)), "salaried_postings": F.count("averagesalary"), "_total": F.sum("averagesalary")}
    counts = postings.groupBy("joblocation").agg(*[x.alias(n) for n, x in sums.items()])
    city, state = city_and_state(F.col("joblocation"))
    known = gazetteer(cities)
    found = counts.withColumns({"_city": city, "_state": state}).join(
        known, (F.col("_city") == F.col("city")) & F.col("_state").eqNullSafe(F.col("state")), "left")
    label = FALLBACK_LABEL.lower()
    other = cities.where(compared(F.col("cityname")) == label).groupBy(F.lit(label).alias("_label")).agg(
        _first_place().alias("_other"))
    placed = found.join(other, F.when(F.col("place").isNull(), label) == F.col("_label"), "left").select(
        F.coalesce("place", "_other").alias("place"), *sums)
    merged = placed.groupBy("place").agg(*[F.sum(n).alias(n) for n in sums])
    names = dict(zip(PLACE, (*PLACE[:-1], "population"), strict=True))
    return merged.select(
        F.col("place.citykey").cast("int").alias("citykey"),
        *[F.col(f"place.{c}").alias(n) for c, n in names.items() if c != "citykey"],
        "postings", "salaried_postings", F.try_divide("_total", "salaried_postings").alias("mean_salary"),
    )
