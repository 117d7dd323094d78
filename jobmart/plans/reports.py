"""Dashboard reports over the fact.

Every report aggregates the fact first and only then joins the (small) dimension
labels it needs, re-aggregating after the join. A label held by k dimension rows
still counts each fact row k times, as a row-level join would, but the join moves
a handful of partial aggregates instead of the fact. All aggregates are
decomposable (counts, sums, min/max, HyperLogLog, quantile sketches), so Spark
combines them map-side and a hot company or state sends one partial row per task
to the shuffle, not its postings.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobmart.functions.dates import period_start
from jobmart.operators.enrich import company_name
from jobmart.operators.ranking import rank_in_groups
from jobmart.sources.tables import DIMENSIONS
from jobmart.vocab import FALLBACK_LABEL, SKILLS

SAL = "averagesalary"

# Dimension attributes a report can slice by: attribute -> (table, key, column).
ATTRIBUTES = {
    "cityname": ("dim_cities", "citykey", "cityname"),
    "city_stateabbrev": ("dim_cities", "citykey", "stateabbrev"),
    "stateabbrev": ("dim_states", "statekey", "stateabbrev"),
    "statename": ("dim_states", "statekey", "statename"),
    "size": ("dim_size", "sizekey", "size"),
    "type": ("dim_type", "typekey", "type"),
    "revenue": ("dim_revenue", "revenuekey", "revenue"),
    "sector": ("dim_sector", "sectorkey", "sector"),
    "industry": ("dim_industry", "industrykey", "industry"),
    "education": ("dim_education", "educationkey", "education"),
    "experience": ("dim_experience", "experiencekey", "experience"),
}


def _total(c):
    """Sum of a column as doubles (NULL when no values)."""
    return F.sum((F.col(c) if isinstance(c, str) else c).cast("double"))


def _mean(total, count):
    """Mean from a sum and a count; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def _sum_long(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _ratio(num, den):
    return F.when(den > 0, num / den)


def with_labels(partial: DataFrame, dims: dict[str, DataFrame], attrs) -> DataFrame:
    """Join the labels of ``attrs`` onto partial aggregates grouped by key.

    Columns of the fact (not dimension attributes) are left as they are.
    """
    by_table: dict[str, list[str]] = {}
    for a in attrs:
        if a in ATTRIBUTES:
            by_table.setdefault(ATTRIBUTES[a][0], []).append(a)
    out = partial
    for table, names in by_table.items():
        key = ATTRIBUTES[names[0]][1]
        d = dims[table].select(
            F.col(key).cast("int").alias("_k"),
            *[F.col(ATTRIBUTES[a][2]).alias(a) for a in names],
        )
        out = out.join(d, F.col(key) == F.col("_k"), "left").drop("_k")
    return out


def keys_of(attrs) -> list[str]:
    """Fact columns needed to group by ``attrs`` before labels are joined."""
    keys = []
    for a in attrs:
        k = ATTRIBUTES[a][1] if a in ATTRIBUTES else a
        if k not in keys:
            keys.append(k)
    return keys


def _skill_rows(fields_per_skill) -> DataFrame:
    """``inline`` expression making one row per skill from per-skill structs."""
    return F.inline(F.array(*[
        F.struct(F.lit(s).alias("skill"), *[e.alias(n) for n, e in fields_per_skill(s)])
        for s in SKILLS
    ]))


# ---------------------------------------------------------------- company reports

def company_summary(fact: DataFrame) -> DataFrame:
    """Per company: postings, rated and salaried postings with means, first and last day."""
    return fact.groupBy("companyname").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("companyrating").alias("rated_postings"),
        _mean(_total("companyrating"), F.count("companyrating")).alias("mean_rating"),
        F.count(SAL).alias("salaried_postings"),
        _mean(_total(SAL), F.count(SAL)).alias("mean_salary"),
        F.min("batch_date").alias("first_day"),
        F.max("batch_date").alias("last_day"),
    )


def top_hiring_companies(fact: DataFrame, top: int = 10) -> DataFrame:
    """Companies ranked by postings within each month; ranks up to ``top``, ties kept."""
    monthly = fact.groupBy(
        F.trunc("batch_date", "month").alias("month_start"), "companyname"
    ).agg(F.count(F.lit(1)).alias("postings"))
    w = Window.partitionBy("month_start").orderBy(F.desc("postings"))
    return (
        monthly.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
    )


def new_companies_per_month(fact: DataFrame) -> DataFrame:
    """Per month: companies active, and companies whose first posting falls in it."""
    per_company_month = fact.groupBy(
        "companyname", F.trunc("batch_date", "month").alias("month_start")
    ).agg(F.lit(1).alias("_one"))
    first_month = F.min("month_start").over(Window.partitionBy("companyname"))
    return (
        per_company_month.withColumn("_first", first_month)
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("active_companies"),
            F.count_if(F.col("_first") == F.col("month_start")).cast("bigint").alias("new_companies"),
        )
    )


def company_salary_rank(fact: DataFrame, dims: dict[str, DataFrame],
                        min_salaried: int = 5) -> DataFrame:
    """Companies ranked by mean salary within their sector (enough salaried rows only)."""
    partial = fact.where(F.col(SAL).isNotNull()).groupBy("sectorkey", "companyname").agg(
        F.count(F.lit(1)).alias("_n"), _total(SAL).alias("_s")
    )
    per = with_labels(partial, dims, ["sector"]).groupBy("sector", "companyname").agg(
        F.sum("_n").cast("bigint").alias("salaried_postings"),
        _mean(F.sum("_s"), F.sum("_n")).alias("mean_salary"),
    ).where(F.col("salaried_postings") >= min_salaried)
    return rank_in_groups(per, "sector", "mean_salary")


def company_name_variants(fact: DataFrame) -> DataFrame:
    """Company names grouped by a spelling-insensitive form.

    The form lower-cases the name, keeps runs of Unicode letters and digits, drops
    trailing legal forms repeatedly and joins the rest with single spaces.
    """
    legal = "inc|llc|corp|corporation|co|ltd|gmbh"
    per_name = fact.groupBy("companyname").agg(F.count(F.lit(1)).alias("_rows"))
    tokens = F.array_join(
        F.regexp_extract_all(F.lower("companyname"), F.lit(r"([\p{L}\p{N}]+)"), 1), " "
    )
    form = F.trim(F.regexp_replace(F.concat(F.lit(" "), tokens), rf"( ({legal}))+$", ""))
    w = Window.partitionBy("form")
    return per_name.withColumn("form", form).select(
        "companyname",
        "form",
        F.count(F.lit(1)).over(w).alias("variants"),
        F.sum("_rows").over(w).cast("bigint").alias("postings"),
    )


# ------------------------------------------------------------------ trend reports

def skill_demand_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Per period and skill: postings, mentions and their share."""
    per = fact.groupBy(period_start(F.col("batch_date"), grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("postings"), *[_sum_long(s).alias(s) for s in SKILLS]
    )
    return per.select(
        "period_start",
        _skill_rows(lambda s: [
            ("postings", F.col("postings")),
            ("mentions", F.col(s)),
            ("share", F.col(s) / F.col("postings")),
        ]),
    )


def requirement_trend(fact: DataFrame, dims: dict[str, DataFrame],
                      grain: str = "month") -> DataFrame:
    """Postings per period by education and experience label."""
    partial = fact.groupBy(
        period_start(F.col("batch_date"), grain).alias("period_start"),
        "educationkey", "experiencekey",
    ).agg(F.count(F.lit(1)).alias("_n"))
    return with_labels(partial, dims, ["education", "experience"]).groupBy(
        "period_start", "education", "experience"
    ).agg(F.sum("_n").cast("bigint").alias("postings"))


def salary_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Per period: postings, salaried postings, lowest, mean and highest salary."""
    return fact.groupBy(period_start(F.col("batch_date"), grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(SAL).alias("salaried_postings"),
        F.min(SAL).alias("lowest_salary"),
        _mean(_total(SAL), F.count(SAL)).alias("mean_salary"),
        F.max(SAL).alias("highest_salary"),
    )


def remote_share_trend(enriched: DataFrame) -> DataFrame:
    """Monthly postings and the share whose city is exactly ``Remote``."""
    return enriched.groupBy(F.trunc("batch_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("jobcity") == "Remote").cast("bigint").alias("remote_postings"),
    ).withColumn("remote_share", F.col("remote_postings") / F.col("postings"))


def skill_share_change(fact: DataFrame) -> DataFrame:
    """Per month and skill: share and its change against the previous calendar month."""
    months = Window.partitionBy("skill").orderBy("month_start")
    follows = F.lag("month_start").over(months) == F.add_months("month_start", -1)
    return skill_demand_trend(fact, "month").select(
        F.col("period_start").alias("month_start"), "skill", "share"
    ).withColumn(
        "previous_share", F.when(follows, F.lag("share").over(months))
    ).withColumn("change", F.col("share") - F.col("previous_share"))


def date_dimension(fact: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last fact day."""
    bounds = fact.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def every_day(per_day: DataFrame) -> DataFrame:
    """Rows per ``day`` with the days missing between them, whose numbers are 0.

    The gaps follow from neighbouring days, so ``per_day`` is computed once.
    """
    following = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    spans = per_day.withColumn("_last", F.coalesce(following, "day")).withColumn(
        "_day", F.explode(F.sequence("day", "_last")))
    counts = [F.when(F.col("_day") == F.col("day"), F.col(c)).otherwise(0).alias(c)
              for c in per_day.columns if c != "day"]
    return spans.select(F.col("_day").alias("day"), *counts)


def daily_posting_counts(fact: DataFrame) -> DataFrame:
    """Postings, distinct companies and salaried postings for every calendar day."""
    return every_day(fact.groupBy(F.col("batch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("companyname").alias("companies"),
        F.count(SAL).alias("salaried_postings"),
    ))


def rolling_skill_share(fact: DataFrame, window_days: int = 28) -> DataFrame:
    """Per calendar day and skill: postings and mentions over the trailing window."""
    per_day = fact.groupBy(F.col("batch_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), *[_sum_long(s).alias(s) for s in SKILLS]
    )
    long = every_day(per_day).select(
        "day",
        _skill_rows(lambda s: [("_n", F.col("_n")), ("_m", F.col(s))]),
    ).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("skill").orderBy("_d").rangeBetween(-(window_days - 1), 0)
    return long.select(
        "day",
        "skill",
        F.sum("_n").over(w).cast("bigint").alias("window_postings"),
        F.sum("_m").over(w).cast("bigint").alias("window_mentions"),
    ).withColumn("share", _ratio(F.col("window_mentions"), F.col("window_postings")))


# ------------------------------------------------------------------- skill reports

def skill_mask(fact: DataFrame):
    """The twelve flags of a row as one 12-bit integer (bit i for ``SKILLS[i]``)."""
    mask = F.lit(0)
    for i, s in enumerate(SKILLS):
        mask = mask + F.when(F.col(s) == 1, 1 << i).otherwise(0)
    return mask


def skill_cooccurrence(fact: DataFrame) -> DataFrame:
    """For each unordered skill pair: postings with both, with either, and Jaccard.

    Rows are first counted per combination of flags (at most 4,096 groups,
    combined map-side), and the 66 pairs are expanded over those counts only, so
    the work after the scan does not grow with the number of postings.
    """
    pairs = list(combinations(range(len(SKILLS)), 2))
    combos = fact.groupBy(skill_mask(fact).alias("_mask")).agg(F.count(F.lit(1)).alias("_n"))
    m = F.col("_mask")
    expanded = combos.select("_n", F.inline(F.array(*[
        F.struct(
            F.lit(SKILLS[a]).alias("skill_a"), F.lit(SKILLS[b]).alias("skill_b"),
            ((m.bitwiseAND(1 << a) != 0) & (m.bitwiseAND(1 << b) != 0)).alias("_both"),
            ((m.bitwiseAND(1 << a) != 0) | (m.bitwiseAND(1 << b) != 0)).alias("_either"),
        )
        for a, b in pairs
    ])))
    out = expanded.groupBy("skill_a", "skill_b").agg(
        _sum_long(F.when(F.col("_both"), F.col("_n"))).alias("both"),
        _sum_long(F.when(F.col("_either"), F.col("_n"))).alias("either"),
    )
    return out.withColumn("jaccard", _ratio(F.col("both"), F.col("either")))


def salary_by_skill(fact: DataFrame) -> DataFrame:
    """Per skill: mentions, and mean salary of postings with and without it."""
    aggs = []
    for s in SKILLS:
        on, off = F.col(s) == 1, F.col(s) == 0
        aggs += [
            _sum_long(F.col(s)).alias(f"{s}_m"),
            F.count(F.when(on, F.col(SAL))).alias(f"{s}_nw"),
            _mean(_total(F.when(on, F.col(SAL))), F.count(F.when(on, F.col(SAL)))).alias(f"{s}_mw"),
            F.count(F.when(off, F.col(SAL))).alias(f"{s}_no"),
            _mean(_total(F.when(off, F.col(SAL))), F.count(F.when(off, F.col(SAL)))).alias(f"{s}_mo"),
        ]
    return fact.agg(*aggs).select(_skill_rows(lambda s: [
        ("mentions", F.col(f"{s}_m")),
        ("salaried_with", F.col(f"{s}_nw")),
        ("mean_salary_with", F.col(f"{s}_mw")),
        ("salaried_without", F.col(f"{s}_no")),
        ("mean_salary_without", F.col(f"{s}_mo")),
    ]))


def skill_demand_by_state(fact: DataFrame, dims: dict[str, DataFrame], grain: str | None = None) -> DataFrame:
    """Per state abbreviation and skill: postings, mentions and share.

    With a ``grain`` (day, week or month) also per period, in ``period_start``.
    """
    period = [period_start(F.col("batch_date"), grain).alias("period_start")] if grain else []
    partial = fact.groupBy(*period, "statekey").agg(
        F.count(F.lit(1)).alias("_n"), *[_sum_long(s).alias(s) for s in SKILLS]
    )
    by = [*(["period_start"] if grain else []), "stateabbrev"]
    per = with_labels(partial, dims, ["stateabbrev"]).groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("postings"),
        *[F.sum(s).cast("bigint").alias(s) for s in SKILLS],
    )
    return per.select(*by, _skill_rows(lambda s: [
        ("postings", F.col("postings")),
        ("mentions", F.col(s)),
        ("share", F.col(s) / F.col("postings")),
    ]))


def weekly_skill_share_by_state(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per ISO week, state and skill: postings, mentions and share."""
    return skill_demand_by_state(fact, dims, "week").withColumnRenamed("period_start", "week_start")


def skill_rank_by_experience(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The twelve skills ranked by mentions within each experience level."""
    partial = fact.groupBy("experiencekey").agg(
        F.count(F.lit(1)).alias("_n"), *[_sum_long(s).alias(s) for s in SKILLS]
    )
    per = with_labels(partial, dims, ["experience"]).groupBy("experience").agg(
        F.sum("_n").alias("_n"), *[F.sum(s).alias(s) for s in SKILLS]
    )
    long = per.select("experience", _skill_rows(lambda s: [
        ("mentions", F.col(s).cast("bigint")),
        ("share", F.col(s) / F.col("_n")),
    ]))
    w = Window.partitionBy("experience").orderBy(F.desc("mentions"))
    return long.withColumn("rank", F.rank().over(w).cast("int"))


# ---------------------------------------------------------------- slicing reports

def slice_by_dimensions(fact: DataFrame, dims: dict[str, DataFrame],
                        by=("sector", "experience")) -> DataFrame:
    """Postings, salaried postings and mean salary by any dimension attributes."""
    by = list(by)
    partial = fact.groupBy(*keys_of(by)).agg(
        F.count(F.lit(1)).alias("_n"), F.count(SAL).alias("_ns"), _total(SAL).alias("_s")
    )
    return with_labels(partial, dims, by).groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("postings"),
        F.sum("_ns").cast("bigint").alias("salaried_postings"),
        _mean(F.sum("_s"), F.sum("_ns")).alias("mean_salary"),
    )


def seniority_salary_summary(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Postings and mean salary for each seniority level."""
    return slice_by_dimensions(fact, dims, ["experience"])


def education_experience_matrix(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Postings by education label (rows) and experience label (columns)."""
    partial = fact.groupBy("educationkey", "experiencekey").agg(F.count(F.lit(1)).alias("_n"))
    labelled = with_labels(partial, dims, ["education", "experience"])
    exp = F.col("experience")

    def cell(cond):
        return _sum_long(F.when(cond, F.col("_n")))

    return labelled.groupBy("education").agg(
        cell(exp == "Entry").alias("entry"),
        cell(exp == "Mid").alias("mid"),
        cell(exp == "Senior").alias("senior"),
        cell((exp == FALLBACK_LABEL) | exp.isNull()).alias("other_unknown"),
    ).withColumn("total", F.col("entry") + F.col("mid") + F.col("senior") + F.col("other_unknown"))


def salary_distribution(fact: DataFrame, dims: dict[str, DataFrame], attrs) -> DataFrame:
    """Per group of dimension attributes: postings, salaried ones, mean and exact median salary.

    The median is exact without holding a group's salaries in one buffer: rows are
    counted per distinct salary (map-side combined), and the middle positions are
    found from running counts over the distinct salaries of each group.
    """
    attrs = list(attrs)
    values = with_labels(
        fact.groupBy(*keys_of(attrs), F.col(SAL).alias("_v")).agg(F.count(F.lit(1)).alias("_c")),
        dims, attrs,
    ).groupBy(*attrs, "_v").agg(F.sum("_c").alias("_c"))
    group = Window.partitionBy(*attrs)
    running = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    salaried = F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)
    ranked = values.withColumn("_s", salaried).select(
        *attrs, "_v", "_c", "_s",
        F.sum("_s").over(running).alias("_cum"), F.sum("_s").over(group).alias("_tot"),
    )

    def value_at(position):
        return F.min(F.when(F.col("_cum") >= position, F.col("_v")))

    return ranked.groupBy(*attrs).agg(
        F.sum("_c").cast("bigint").alias("postings"),
        F.sum("_s").cast("bigint").alias("salaried_postings"),
        _mean(F.sum(F.col("_v") * F.col("_s")), F.sum("_s")).alias("mean_salary"),
        ((value_at(F.floor((F.col("_tot") + 1) / 2)) + value_at(F.floor(F.col("_tot") / 2) + 1)) / 2)
        .alias("median_salary"),
    )


def salary_by_state(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per state: postings, salaried postings, mean and exact median salary."""
    return salary_distribution(fact, dims, ["stateabbrev", "statename"])


def salary_by_company_size(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per company size band and seniority: postings, salaried ones and the median salary."""
    return salary_distribution(fact, dims, ["size", "experience"]).drop("mean_salary")


def approx_salary_quantiles(fact: DataFrame, dims: dict[str, DataFrame],
                            accuracy: int = 10000) -> DataFrame:
    """Salary quartiles and 90th percentile per experience level, from a sketch.

    ``percentile_approx`` has rank error at most 1/accuracy of the group size and
    merges map-side, so a large level never sits in one buffer.
    """
    rows = with_labels(
        fact.where(F.col(SAL).isNotNull()).select("experiencekey", SAL), dims, ["experience"]
    )
    q = F.percentile_approx(SAL, [0.25, 0.5, 0.75, 0.9], accuracy)
    return rows.groupBy("experience").agg(
        F.count(F.lit(1)).alias("salaried_postings"), q.alias("_q")
    ).select(
        "experience", "salaried_postings",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_distinct_companies(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly postings and a HyperLogLog estimate of distinct companies."""
    return fact.groupBy(F.trunc("batch_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("companyname", rsd).cast("double").alias("approx_companies"),
    )


# ------------------------------------------------------------------ row selections

def filter_by_skills(fact: DataFrame, skills=("python", "sql"), how: str = "all") -> DataFrame:
    """Fact postings flagged for all (or any) of the chosen skills."""
    chosen = [s.lower() for s in skills]
    unknown = [s for s in chosen if s not in SKILLS]
    if unknown or not chosen:
        raise ValueError(f"skills must be among {SKILLS}, got {list(skills)}")
    conds = [F.col(s) == 1 for s in chosen]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    return fact.where(cond)


def description_search(clean: DataFrame, phrase: str = "kafka", keep=()) -> DataFrame:
    """Clean postings whose description contains ``phrase``, ignoring case; ``keep`` names more columns."""
    hit = F.contains(F.lower("jobdescription"), F.lower(F.lit(phrase)))
    return clean.where(hit).select(
        "batch_date", "companyname", "jobtitle", "joblocation", "jobsalary", *keep
    )


# ------------------------------------------------------- checks of labels and crawling

def unmatched_labels(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Posting values that no label of their dimension equals, with their postings.

    These fall back to ``Other / Unknown`` in the fact. Values are counted first, so only
    distinct ones meet the dimensions.
    """
    checked = [d for d in DIMENSIONS if d.conform]
    cells = F.inline(F.array(*[
        F.struct(F.lit(d.source).alias("column_name"), F.col(d.source).alias("value")) for d in checked
    ]))
    counts = enriched.select(cells).where("value is not null").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("postings"))
    labels = reduce(DataFrame.union, [
        dims[d.table].select(F.lit(d.source).alias("column_name"), F.col(d.label).alias("value"))
        for d in checked
    ])
    return counts.join(labels, ["column_name", "value"], "left_anti")


def reposted_roles(clean: DataFrame) -> DataFrame:
    """Roles that a company posts on several days, with the longest gap between two of them.

    A role is a company's name without its rating line, a title and a location. Rows are
    counted per role and day first, so a role posted very often is at most one row a day.
    """
    role = ["companyname", "jobtitle", "joblocation"]
    days = clean.withColumn("companyname", company_name(F.col("companyname"))).dropna(subset=role).groupBy(
        *role, "batch_date").agg(F.count(F.lit(1)).alias("_n"))
    gap = F.date_diff("batch_date", F.lag("batch_date").over(Window.partitionBy(*role).orderBy("batch_date")))
    return days.withColumn("_gap", gap).groupBy(*role).agg(
        F.sum("_n").alias("postings"),
        F.count(F.lit(1)).alias("days"),
        F.min("batch_date").alias("first_day"),
        F.max("batch_date").alias("last_day"),
        F.max("_gap").alias("longest_gap"),
    ).where("days > 1")


# ------------------------------------------------------------------ company dimension

COMPANY_ATTRIBUTES = ("companysize", "companytype", "companysector", "companyindustry", "companyrevenue")


def company_history(enriched: DataFrame) -> DataFrame:
    """Each company's size, type, sector, industry and revenue over time, a version per change.

    A day's value is the most frequent one of the company's postings of that day, the first in
    code point order if tied, and that of the company's previous day if none states it. Postings
    are counted per company, day and value first; versions are then found among a company's
    days, so a company with very many postings is no larger than its calendar.
    """
    attributes = list(COMPANY_ATTRIBUTES)
    per_day = enriched.where("companyname is not null").groupBy("companyname", "batch_date", *attributes).agg(
        F.count(F.lit(1)).alias("_n"))
    cells = F.inline(F.array(*[
        F.struct(F.lit(a).alias("_attribute"), F.col(a).alias("_value")) for a in attributes]))
    counts = per_day.select("companyname", "batch_date", "_n", cells).groupBy(
        "companyname", "batch_date", "_attribute", "_value").agg(F.sum("_n").alias("_n"))

    def most_frequent(attribute):
        stated = (F.col("_attribute") == attribute) & F.col("_value").isNotNull()
        return F.min(F.when(stated, F.struct(-F.col("_n"), F.col("_value"))))["_value"]

    days = counts.groupBy("companyname", "batch_date").agg(*[most_frequent(a).alias(a) for a in attributes])
    by_day = Window.partitionBy("companyname").orderBy("batch_date")
    filled = days.select("companyname", "batch_date", *[F.last(a, ignorenulls=True).over(by_day).alias(a) for a in attributes])
    now = F.struct(*attributes)
    starts = filled.withColumn("_before", F.lag(now).over(by_day)).where(~now.eqNullSafe(F.col("_before")))
    return starts.select(
        "companyname", F.row_number().over(by_day).alias("version"), *attributes,
        F.col("batch_date").alias("valid_from"),
        F.date_sub(F.lead("batch_date").over(by_day), 1).alias("valid_to"),
    )
