"""Enriched postings to the star-schema fact, and back to labels.

Each of the nine lookups is a left equi-join of the fact to a dimension on its
label. Dimensions are small, fixed tables, so Spark plans these as broadcast hash
joins from the measured scan size (the broadcast threshold is the size check;
above it Spark falls back to a sort-merge join) and the fact is never shuffled.

Lookup semantics are exact and case-sensitive. For the seven conformed lookups a
value that is NULL or not a label of its dimension takes the key of the
``Other / Unknown`` row. A label held by k dimension rows yields k fact rows, and a
value with no row at all gets a NULL key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.sources.tables import DIMENSIONS, Dimension
from jobmart.vocab import ENRICHED_COLUMNS, FACT_COLUMNS, FALLBACK_LABEL, SKILLS


def lookup(df: DataFrame, dim_table: DataFrame, dim: Dimension) -> tuple[DataFrame, object]:
    """Join ``dim`` onto ``df``; returns the joined rows and the key expression.

    The exact match joins on the label; for a conformed dimension a second join
    finds the ``Other / Unknown`` row(s) for values with no exact match. The key
    expression is applied by the caller in one final projection.
    """
    tag = dim.key
    exact = dim_table.select(
        F.col(dim.label).alias(f"_{tag}_label"), F.col(dim.key).cast("int").alias(f"_{tag}_k1")
    )
    out = df.join(exact, F.col(dim.source) == F.col(f"_{tag}_label"), "left")
    if not dim.conform:
        return out, F.col(f"_{tag}_k1")
    fallback = dim_table.where(F.col(dim.label) == FALLBACK_LABEL).select(
        F.col(dim.label).alias(f"_{tag}_fb_label"), F.col(dim.key).cast("int").alias(f"_{tag}_k2")
    )
    wants_fallback = F.when(F.col(f"_{tag}_k1").isNull(), F.lit(FALLBACK_LABEL))
    out = out.join(fallback, wants_fallback == F.col(f"_{tag}_fb_label"), "left")
    return out, F.coalesce(F.col(f"_{tag}_k1"), F.col(f"_{tag}_k2"))


def build_fact(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The 30-column fact in load order, plus ``batch_date``, with curated types."""
    df = enriched
    keys = {}
    for dim in DIMENSIONS:
        df, keys[dim.key] = lookup(df, dims[dim.table], dim)
    cols = []
    for c in FACT_COLUMNS:
        if c == "companyname":
            cols.append(F.coalesce(F.col(c), F.lit(FALLBACK_LABEL)).alias(c))
        elif c == "companyyearfounded":
            cols.append(F.col(c).try_cast("int").alias(c))
        elif c in keys:
            cols.append(keys[c].alias(c))
        elif c in SKILLS or c == "companyage":
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    extra = [c for c in enriched.columns if c not in ENRICHED_COLUMNS]
    return df.select(*cols, F.col("batch_date"), *extra)


def denormalize_star(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace every fact key by its dimension row's labels.

    A key held by k rows repeats the fact row k times; a NULL or unknown key gives
    NULL labels. Joins are on the declared keys, so they broadcast like the lookups.
    """
    def by_key(table, key, **labels):
        d = dims[table].select(
            F.col(key).cast("int").alias(f"_{key}"),
            *[F.col(src).alias(dst) for dst, src in labels.items()],
        )
        return d, F.col(key) == F.col(f"_{key}"), f"_{key}"

    joins = [
        by_key("dim_cities", "citykey", cityname="cityname", city_stateabbrev="stateabbrev"),
        by_key("dim_states", "statekey", stateabbrev="stateabbrev", statename="statename"),
        by_key("dim_size", "sizekey", size="size"),
        by_key("dim_type", "typekey", type="type"),
        by_key("dim_revenue", "revenuekey", revenue="revenue"),
        by_key("dim_sector", "sectorkey", sector="sector"),
        by_key("dim_industry", "industrykey", industry="industry"),
        by_key("dim_education", "educationkey", education="education"),
        by_key("dim_experience", "experiencekey", experience="experience"),
    ]
    df = fact
    for d, cond, tmp in joins:
        df = df.join(d, cond, "left").drop(tmp)
    return df.select(
        "date", "batch_date", "companyname", "companyrating", "companyyearfounded",
        "companyage", "easyapply", "cityname", "city_stateabbrev", "stateabbrev",
        "statename", "size", "type", "revenue", "sector", "industry", "education",
        "experience", "minsalary", "maxsalary", "averagesalary", *SKILLS,
    )


def export_types(fact: DataFrame) -> DataFrame:
    """Fact columns as the relational export stores them.

    ``date`` becomes a DATE, keys, year and age smallint, flags boolean;
    ``batch_date`` is dropped.
    """
    cols = []
    for c in FACT_COLUMNS:
        if c == "date":
            cols.append(F.try_to_date(F.col(c), "MM-dd-yyyy").alias(c))
        elif c in SKILLS:
            cols.append((F.col(c) == 1).alias(c))
        elif c.endswith("key") or c in ("companyyearfounded", "companyage"):
            cols.append(F.col(c).try_cast("smallint").alias(c))
        else:
            cols.append(F.col(c))
    return fact.select(*cols)


def write_jdbc(fact: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append the fact, with the export's types, to a relational table over JDBC.

    Spark creates the table on first write (append mode creates it when absent).
    """
    export_types(fact).write.jdbc(url, table, mode="append", properties=properties or {})


def dimension_domains(dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct labels of the seven conformed dimensions: (table_name, label).

    The lookups use these as join keys; nothing is collected to the driver.
    """
    parts = [
        dims[d.table].select(F.lit(d.table).alias("table_name"),
                             F.col(d.label).cast("string").alias("label"))
        for d in DIMENSIONS if d.conform
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("label").isNotNull()).distinct()
