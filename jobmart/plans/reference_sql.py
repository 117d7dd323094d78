"""Reference SQL for the jobs, written independently of the Spark code.

Each constant is a complete DuckDB query over the stored tables registered as
views under their own names (``raw_postings``, ``dim_cities``, ...). The tests run
them next to the Spark jobs and compare the results. The SQL states the rules the
way the documentation does (``IN`` for membership, ``CASE`` chains for tiers), not
the way the Spark plan is built.
"""

from __future__ import annotations

from jobmart.vocab import (
    CATEGORY_DOMAINS,
    EDUCATION_TIERS,
    EXPERIENCE_TIERS,
    FACT_COLUMNS,
    MISSING_MARKERS,
    RAW_FIELDS,
    SKILLS,
)


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


# White space stripped from both ends of every cell, as code points.
_SPACE_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680,
                *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_SPACES = " || ".join(f"chr({c})" for c in _SPACE_CODES)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_SPACES})"


def _clean_cell(field: str) -> str:
    raw = f'"{field}"'
    if field == "CompanyYearFounded":
        raw = f"CASE WHEN regexp_full_match({raw}, '[0-9]+') THEN {raw} END"
    s = _strip(raw)
    value = f"CASE WHEN {s} IN {_in_list(MISSING_MARKERS)} THEN NULL ELSE {s} END"
    name = field.lower()
    if name in CATEGORY_DOMAINS:
        value = f"CASE WHEN ({value}) IN {_in_list(CATEGORY_DOMAINS[name])} THEN ({value}) END"
    if name == "companyrating":
        value = f"CASE WHEN isnan(TRY_CAST(({value}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(({value}) AS DOUBLE) END"
    return f"{value} AS {name}"


def _mean(col: str, where: str = "") -> str:
    """Mean from an exact DECIMAL(38,3) sum, as the jobs compute it."""
    f = f" FILTER (WHERE {where})" if where else ""
    return (f"CASE WHEN count({col}){f} > 0 THEN "
            f"CAST(sum(CAST({col} AS DECIMAL(38,3))){f} AS DOUBLE) / count({col}){f} END")


def _median(col: str) -> str:
    """The middle value, or the mean of the two middle values."""
    vals = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    n = f"count({col})"
    return (f"CASE WHEN {n} > 0 THEN ({vals}[CAST(floor(({n} + 1) / 2) AS BIGINT)] + "
            f"{vals}[CAST(floor({n} / 2) + 1 AS BIGINT)]) / 2 END")


def _tier(text: str, tiers) -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({text}, {_quote(k)})" for k in kws) + f" THEN {_quote(label)}"
        for label, kws in tiers
    )
    return f"CASE {whens} ELSE 'Other / Unknown' END"


def _bound(b: str) -> str:
    return (f"CASE WHEN suffix({b}, 'K') THEN TRY_CAST(replace({b}, 'K', '000') AS DOUBLE) "
            f"ELSE TRY_CAST({b} AS DOUBLE) * 2080 END")


# Current records of valid raw files, cleaned: 15 columns, one row per record.
CLEAN_SQL = f"""
WITH named AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), 'Raw_([0-9]{{8}})', 1) AS day_text
  FROM raw_postings
), files AS (
  SELECT *, CASE WHEN day_text <> '' THEN CAST(TRY_STRPTIME(day_text, '%Y%m%d') AS DATE) END AS batch_date
  FROM named WHERE suffix(source_file, '.json')
), latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM files WHERE batch_date IS NOT NULL GROUP BY source_file
), current AS (
  SELECT DISTINCT ON (f.source_file, f.landed_at, f.record_no) f.*
  FROM files f JOIN latest l ON f.source_file = l.source_file AND f.landed_at = l.landed_at
)
SELECT {", ".join(_clean_cell(f) for f in RAW_FIELDS)},
       strftime(batch_date, '%m-%d-%Y') AS date, batch_date
FROM current
WHERE "CompanyName" IS NOT NULL AND "JobTitle" IS NOT NULL AND "JobLocation" IS NOT NULL
"""

_SALARY = ("replace(split_part(replace(replace(jobsalary, 'Employer Provided Salary:', ''), "
           "' (Jobboard est.)', ''), ' Per Hour', 1), '$', '')")

def _enriched_sql(keep_commas: bool = False) -> str:
    name = ("trim(split_part(companyname, chr(10), 1), ' ')" if keep_commas else
            "trim(replace(split_part(companyname, chr(10), 1), ',', ''), ' ')")
    return f"""
WITH clean AS ({CLEAN_SQL}),
s AS (
  SELECT *, trim(split_part({_SALARY}, ' - ', 1), ' ') AS lo_text,
            trim(string_split({_SALARY}, ' - ')[-1], ' ') AS hi_text,
            lower(jobdescription) AS d, lower(jobtitle) AS t
  FROM clean
)
SELECT date,
       {name} AS companyname,
       companyrating, companyrevenue, companysector, companyindustry, companysize,
       trim(string_split(companytype, ' - ')[-1], ' ') AS companytype,
       companyyearfounded, easyapply,
       trim(split_part(joblocation, ',', 1), ' ') AS jobcity,
       trim(string_split(joblocation, ',')[-1], ' ') AS jobstate,
       {_bound('lo_text')} AS minsalary,
       {_bound('hi_text')} AS maxsalary,
       ({_bound('lo_text')} + {_bound('hi_text')}) / 2 AS averagesalary,
       CAST(year(batch_date) - TRY_CAST(companyyearfounded AS INTEGER) AS INTEGER) AS companyage,
       {_tier('d', EDUCATION_TIERS)} AS educationlevel,
       {", ".join(f"CASE WHEN contains(d, {_quote(k)}) THEN 1 ELSE 0 END AS {k}" for k in SKILLS)},
       {_tier('t', EXPERIENCE_TIERS)} AS experiencelevel,
       batch_date
FROM s
"""


ENRICHED_SQL = _enriched_sql()

# (dimension, key, label, enriched column, falls back to 'Other / Unknown')
_LOOKUPS = (
    ("dim_cities", "citykey", "cityname", "jobcity", True),
    ("dim_states", "statekey", "stateabbrev", "jobstate", True),
    ("dim_size", "sizekey", "size", "companysize", True),
    ("dim_sector", "sectorkey", "sector", "companysector", True),
    ("dim_industry", "industrykey", "industry", "companyindustry", True),
    ("dim_revenue", "revenuekey", "revenue", "companyrevenue", True),
    ("dim_type", "typekey", "type", "companytype", True),
    ("dim_education", "educationkey", "education", "educationlevel", False),
    ("dim_experience", "experiencekey", "experience", "experiencelevel", False),
)


def _lookup_joins() -> str:
    out = []
    for i, (table, key, label, col, conform) in enumerate(_LOOKUPS):
        value = f"e.{col}"
        if conform:
            value = (f"CASE WHEN e.{col} IN (SELECT {label} FROM {table}) "
                     f"THEN e.{col} ELSE 'Other / Unknown' END")
        out.append(f"LEFT JOIN {table} j{i} ON j{i}.{label} = {value}")
    return "\n".join(out)


def _fact_sql(keep_commas: bool = False) -> str:
    return f"""
WITH e AS ({_enriched_sql(keep_commas)})
SELECT e.date, coalesce(e.companyname, 'Other / Unknown') AS companyname, e.companyrating,
       CAST(j5.revenuekey AS INTEGER) AS revenuekey, CAST(j3.sectorkey AS INTEGER) AS sectorkey,
       CAST(j4.industrykey AS INTEGER) AS industrykey, CAST(j2.sizekey AS INTEGER) AS sizekey,
       CAST(j6.typekey AS INTEGER) AS typekey, CAST(j7.educationkey AS INTEGER) AS educationkey,
       CAST(j8.experiencekey AS INTEGER) AS experiencekey,
       TRY_CAST(e.companyyearfounded AS INTEGER) AS companyyearfounded, e.companyage, e.easyapply,
       CAST(j0.citykey AS INTEGER) AS citykey, CAST(j1.statekey AS INTEGER) AS statekey,
       e.minsalary, e.maxsalary, e.averagesalary,
       {", ".join(f"e.{s}" for s in SKILLS)}, e.batch_date
FROM e
{_lookup_joins()}
"""


FACT_SQL = _fact_sql()

# The first curated variant keeps commas in company names.
FACT_KEEPING_COMMAS_SQL = _fact_sql(keep_commas=True)


def with_fact(select: str) -> str:
    """A query over the fact, given as the CTE ``fact``."""
    return f"WITH fact AS ({FACT_SQL})\n{select}"


_MONTH = "CAST(date_trunc('month', batch_date) AS DATE)"

COMPANY_SUMMARY_SQL = with_fact(f"""
SELECT companyname, count(*) AS postings, count(companyrating) AS rated_postings,
       {_mean('companyrating')} AS mean_rating, count(averagesalary) AS salaried_postings,
       {_mean('averagesalary')} AS mean_salary, min(batch_date) AS first_day, max(batch_date) AS last_day
FROM fact GROUP BY companyname
""")

SALARY_TREND_SQL = with_fact(f"""
SELECT {_MONTH} AS period_start, count(*) AS postings, count(averagesalary) AS salaried_postings,
       min(averagesalary) AS lowest_salary, {_mean('averagesalary')} AS mean_salary,
       max(averagesalary) AS highest_salary
FROM fact GROUP BY 1
""")

SKILL_DEMAND_TREND_SQL = with_fact(f"""
SELECT period_start, skill, postings, mentions, mentions / postings AS share FROM (
  SELECT {_MONTH} AS period_start, count(*) AS postings,
         {", ".join(f"sum({s}) AS {s}" for s in SKILLS)}
  FROM fact GROUP BY 1
) UNPIVOT (mentions FOR skill IN ({", ".join(SKILLS)}))
""")

SENIORITY_SALARY_SUMMARY_SQL = with_fact(f"""
SELECT x.experience, count(*) AS postings, count(f.averagesalary) AS salaried_postings,
       {_mean('f.averagesalary')} AS mean_salary
FROM fact f LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
GROUP BY x.experience
""")

SLICE_BY_DIMENSIONS_SQL = with_fact(f"""
SELECT s.sector, x.experience, count(*) AS postings, count(f.averagesalary) AS salaried_postings,
       {_mean('f.averagesalary')} AS mean_salary
FROM fact f
LEFT JOIN dim_sector s ON s.sectorkey = f.sectorkey
LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
GROUP BY s.sector, x.experience
""")

REQUIREMENT_TREND_SQL = with_fact(f"""
SELECT {_MONTH} AS period_start, d.education, x.experience, count(*) AS postings
FROM fact f
LEFT JOIN dim_education d ON d.educationkey = f.educationkey
LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
GROUP BY 1, 2, 3
""")

TOP_HIRING_COMPANIES_SQL = with_fact(f"""
SELECT month_start, companyname, postings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY month_start ORDER BY postings DESC) AS rank FROM (
    SELECT {_MONTH} AS month_start, companyname, count(*) AS postings FROM fact GROUP BY 1, 2))
WHERE rank <= 10
""")

NEW_COMPANIES_PER_MONTH_SQL = with_fact(f"""
, firsts AS (SELECT companyname, min(batch_date) AS first_day FROM fact GROUP BY 1)
SELECT {_MONTH} AS month_start, count(DISTINCT f.companyname) AS active_companies,
       count(DISTINCT CASE WHEN CAST(date_trunc('month', c.first_day) AS DATE) = {_MONTH}
                           THEN f.companyname END) AS new_companies
FROM fact f JOIN firsts c USING (companyname) GROUP BY 1
""")

REMOTE_SHARE_TREND_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT {_MONTH} AS month_start, count(*) AS postings,
       count(*) FILTER (WHERE jobcity = 'Remote') AS remote_postings,
       count(*) FILTER (WHERE jobcity = 'Remote') / count(*) AS remote_share
FROM e GROUP BY 1
"""

CLEANING_AUDIT_SQL = f"""
WITH named AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), 'Raw_([0-9]{{8}})', 1) AS day_text
  FROM raw_postings
), files AS (
  SELECT *, CASE WHEN day_text <> '' THEN CAST(TRY_STRPTIME(day_text, '%Y%m%d') AS DATE) END AS batch_date
  FROM named WHERE suffix(source_file, '.json')
), latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM files WHERE batch_date IS NOT NULL GROUP BY source_file
), current AS (
  SELECT DISTINCT ON (f.source_file, f.landed_at, f.record_no) f.*
  FROM files f JOIN latest l ON f.source_file = l.source_file AND f.landed_at = l.landed_at
), flagged AS (
  SELECT batch_date,
         "CompanyName" IS NULL AS no_company,
         "CompanyName" IS NOT NULL AND ("JobTitle" IS NULL OR "JobLocation" IS NULL) AS no_tl,
         "CompanyYearFounded" IS NOT NULL AND NOT coalesce(
             regexp_full_match("CompanyYearFounded", '[0-9]+')
             AND {_strip('"CompanyYearFounded"')} NOT IN {_in_list(MISSING_MARKERS)}, false) AS year_bad,
         {" OR ".join(
             f"coalesce({_strip(chr(34) + f + chr(34))} NOT IN {_in_list(MISSING_MARKERS)} "
             f"AND {_strip(chr(34) + f + chr(34))} NOT IN {_in_list(CATEGORY_DOMAINS[f.lower()])}, false)"
             for f in ("CompanySize", "CompanyType", "CompanySector", "CompanyIndustry", "CompanyRevenue"))
         } AS cat_bad
  FROM current
)
SELECT batch_date, count(*) AS records,
       count(*) FILTER (WHERE no_company) AS no_company,
       count(*) FILTER (WHERE no_tl) AS no_title_or_location,
       count(*) FILTER (WHERE NOT no_company AND NOT no_tl) AS kept,
       count(*) FILTER (WHERE NOT no_company AND NOT no_tl AND year_bad) AS year_rejected,
       count(*) FILTER (WHERE NOT no_company AND NOT no_tl AND cat_bad) AS category_rejected
FROM flagged GROUP BY batch_date
"""

CHECK_FOREIGN_KEYS_SQL = with_fact("\nUNION ALL\n".join(
    f"""SELECT '{key}' AS key_column, f.{key} AS key_value, count(*) AS fact_rows
FROM fact f WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)
GROUP BY f.{key}"""
    for table, key, *_rest in _LOOKUPS))

DAILY_POSTING_COUNTS_SQL = with_fact("""
, days AS (
  SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM fact
)
SELECT d.day, count(f.batch_date) AS postings, count(DISTINCT f.companyname) AS companies,
       count(f.averagesalary) AS salaried_postings
FROM days d LEFT JOIN fact f ON f.batch_date = d.day GROUP BY d.day
""")

EDUCATION_EXPERIENCE_MATRIX_SQL = with_fact("""
SELECT d.education,
       count(*) FILTER (WHERE x.experience = 'Entry') AS entry,
       count(*) FILTER (WHERE x.experience = 'Mid') AS mid,
       count(*) FILTER (WHERE x.experience = 'Senior') AS senior,
       count(*) FILTER (WHERE x.experience = 'Other / Unknown' OR x.experience IS NULL) AS other_unknown,
       count(*) FILTER (WHERE x.experience IN ('Entry', 'Mid', 'Senior', 'Other / Unknown')
                        OR x.experience IS NULL) AS total
FROM fact f
LEFT JOIN dim_education d ON d.educationkey = f.educationkey
LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
GROUP BY d.education
""")

SALARY_BY_STATE_SQL = with_fact(f"""
SELECT s.stateabbrev, s.statename, count(*) AS postings, count(f.averagesalary) AS salaried_postings,
       {_mean('f.averagesalary')} AS mean_salary, {_median('f.averagesalary')} AS median_salary
FROM fact f LEFT JOIN dim_states s ON s.statekey = f.statekey
GROUP BY s.stateabbrev, s.statename
""")

SKILL_COOCCURRENCE_SQL = with_fact("\nUNION ALL\n".join(
    f"""SELECT '{a}' AS skill_a, '{b}' AS skill_b,
       count(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS both,
       count(*) FILTER (WHERE {a} = 1 OR {b} = 1) AS either,
       CASE WHEN count(*) FILTER (WHERE {a} = 1 OR {b} = 1) > 0
            THEN count(*) FILTER (WHERE {a} = 1 AND {b} = 1)
                 / count(*) FILTER (WHERE {a} = 1 OR {b} = 1) END AS jaccard
FROM fact"""
    for i, a in enumerate(SKILLS) for b in SKILLS[i + 1:]))


SALARY_BY_SKILL_SQL = with_fact("\nUNION ALL\n".join(
    f"""SELECT '{s}' AS skill, count(*) FILTER (WHERE {s} = 1) AS mentions,
       count(averagesalary) FILTER (WHERE {s} = 1) AS salaried_with,
       {_mean('averagesalary', f'{s} = 1')} AS mean_salary_with,
       count(averagesalary) FILTER (WHERE {s} = 0) AS salaried_without,
       {_mean('averagesalary', f'{s} = 0')} AS mean_salary_without
FROM fact""" for s in SKILLS))

SKILL_DEMAND_BY_STATE_SQL = with_fact(f"""
SELECT stateabbrev, skill, postings, mentions, mentions / postings AS share FROM (
  SELECT s.stateabbrev, count(*) AS postings, {", ".join(f"sum(f.{k}) AS {k}" for k in SKILLS)}
  FROM fact f LEFT JOIN dim_states s ON s.statekey = f.statekey
  GROUP BY s.stateabbrev
) UNPIVOT INCLUDE NULLS (mentions FOR skill IN ({", ".join(SKILLS)}))
""")

SKILL_RANK_BY_EXPERIENCE_SQL = with_fact(f"""
SELECT experience, skill, mentions, mentions / n AS share,
       CAST(rank() OVER (PARTITION BY experience ORDER BY mentions DESC) AS INTEGER) AS rank
FROM (
  SELECT x.experience, count(*) AS n, {", ".join(f"sum(f.{k}) AS {k}" for k in SKILLS)}
  FROM fact f LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
  GROUP BY x.experience
) UNPIVOT INCLUDE NULLS (mentions FOR skill IN ({", ".join(SKILLS)}))
""")

COMPANY_SALARY_RANK_SQL = with_fact(f"""
SELECT sector, companyname, salaried_postings, mean_salary,
       CAST(rank() OVER (PARTITION BY sector ORDER BY mean_salary DESC) AS INTEGER) AS rank
FROM (
  SELECT s.sector, f.companyname, count(*) AS salaried_postings, {_mean('f.averagesalary')} AS mean_salary
  FROM fact f LEFT JOIN dim_sector s ON s.sectorkey = f.sectorkey
  WHERE f.averagesalary IS NOT NULL
  GROUP BY s.sector, f.companyname
  HAVING count(*) >= 5
)
""")

DATE_DIMENSION_SQL = with_fact("""
SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE) AS date
FROM fact
""")

REPEATED_POSTINGS_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT batch_date, companyname, jobtitle, joblocation, jobsalary, count(*) AS copies
FROM clean
GROUP BY companyname, jobtitle, joblocation, easyapply, jobdescription, jobsalary, companyrating,
         companysize, companytype, companysector, companyyearfounded, companyindustry,
         companyrevenue, date, batch_date
HAVING count(*) > 1
"""

DESCRIPTION_SEARCH_SQL = f"""
WITH clean AS ({CLEAN_SQL})
SELECT batch_date, companyname, jobtitle, joblocation, jobsalary
FROM clean WHERE contains(lower(jobdescription), lower('kafka'))
"""

FILTER_BY_SKILLS_SQL = with_fact("SELECT * FROM fact WHERE python = 1 AND sql = 1")

DENORMALIZE_STAR_SQL = with_fact(f"""
SELECT f.date, f.batch_date, f.companyname, f.companyrating, f.companyyearfounded, f.companyage,
       f.easyapply, c.cityname, c.stateabbrev AS city_stateabbrev, s.stateabbrev, s.statename,
       z.size, t.type, r.revenue, se.sector, i.industry, ed.education, x.experience,
       f.minsalary, f.maxsalary, f.averagesalary, {", ".join(f"f.{k}" for k in SKILLS)}
FROM fact f
LEFT JOIN dim_cities c ON c.citykey = f.citykey
LEFT JOIN dim_states s ON s.statekey = f.statekey
LEFT JOIN dim_size z ON z.sizekey = f.sizekey
LEFT JOIN dim_type t ON t.typekey = f.typekey
LEFT JOIN dim_revenue r ON r.revenuekey = f.revenuekey
LEFT JOIN dim_sector se ON se.sectorkey = f.sectorkey
LEFT JOIN dim_industry i ON i.industrykey = f.industrykey
LEFT JOIN dim_education ed ON ed.educationkey = f.educationkey
LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
""")

ROLLING_SKILL_SHARE_SQL = with_fact(f"""
, days AS (
  SELECT CAST(unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM fact
), per AS (
  SELECT d.day, count(f.batch_date) AS window_postings,
         {", ".join(f"coalesce(sum(f.{k}), 0) AS {k}" for k in SKILLS)}
  FROM days d LEFT JOIN fact f ON f.batch_date BETWEEN d.day - INTERVAL 27 DAY AND d.day
  GROUP BY d.day
)
SELECT day, skill, window_postings, window_mentions,
       CASE WHEN window_postings > 0 THEN window_mentions / window_postings END AS share
FROM per UNPIVOT (window_mentions FOR skill IN ({", ".join(SKILLS)}))
""")

SKILL_SHARE_CHANGE_SQL = with_fact(f"""
, shares AS (
  SELECT month_start, skill, mentions / postings AS share FROM (
    SELECT {_MONTH} AS month_start, count(*) AS postings, {", ".join(f"sum({k}) AS {k}" for k in SKILLS)}
    FROM fact GROUP BY 1
  ) UNPIVOT (mentions FOR skill IN ({", ".join(SKILLS)}))
)
SELECT a.month_start, a.skill, a.share, b.share AS previous_share, a.share - b.share AS change
FROM shares a LEFT JOIN shares b
  ON b.skill = a.skill AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
""")

RECONCILE_ZONES_SQL = f"""
WITH named AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), 'Raw_([0-9]{{8}})', 1) AS day_text
  FROM raw_postings
), files AS (
  SELECT *, CASE WHEN day_text <> '' THEN CAST(TRY_STRPTIME(day_text, '%Y%m%d') AS DATE) END AS batch_date
  FROM named WHERE suffix(source_file, '.json')
), latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM files WHERE batch_date IS NOT NULL GROUP BY source_file
), raw_days AS (
  SELECT f.batch_date, count(DISTINCT (f.source_file, f.landed_at, f.record_no)) AS raw_records
  FROM files f JOIN latest l ON f.source_file = l.source_file AND f.landed_at = l.landed_at
  GROUP BY f.batch_date
), clean_days AS (
  SELECT batch_date, count(*) AS clean_rows FROM ({CLEAN_SQL}) GROUP BY batch_date
), fact_days AS (
  SELECT batch_date, count(*) AS fact_rows FROM ({FACT_SQL}) GROUP BY batch_date
)
SELECT r.batch_date, r.raw_records, coalesce(c.clean_rows, 0) AS clean_rows,
       coalesce(f.fact_rows, 0) AS fact_rows
FROM raw_days r LEFT JOIN clean_days c USING (batch_date) LEFT JOIN fact_days f USING (batch_date)
"""

LATE_LANDINGS_SQL = """
WITH uploads AS (
  SELECT source_file, landed_at, count(DISTINCT record_no) AS records
  FROM raw_postings GROUP BY source_file, landed_at
), named AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), 'Raw_([0-9]{8})', 1) AS day_text
  FROM uploads
), dated AS (
  SELECT *, CASE WHEN day_text <> '' THEN CAST(TRY_STRPTIME(day_text, '%Y%m%d') AS DATE) END AS scrape_day,
         CAST(timezone('America/Los_Angeles', landed_at) AS DATE) AS landing_day
  FROM named
)
SELECT source_file, landed_at, scrape_day, landing_day,
       CAST(landing_day - scrape_day AS INTEGER) AS days_late,
       landed_at > min(landed_at) OVER (PARTITION BY source_file) AS replaces_earlier,
       records
FROM dated
"""

_SMALL = ("revenuekey", "sectorkey", "industrykey", "sizekey", "typekey", "educationkey",
          "experiencekey", "companyyearfounded", "companyage", "citykey", "statekey") + SKILLS


def _warehouse_select() -> str:
    cols = []
    for c in ("date", "companyname", "companyrating", "revenuekey", "sectorkey", "industrykey",
              "sizekey", "typekey", "educationkey", "experiencekey", "companyyearfounded",
              "companyage", "easyapply", "citykey", "statekey", "minsalary", "maxsalary",
              "averagesalary") + SKILLS + ("batch_date",):
        cols.append(f"TRY_CAST({c} AS SMALLINT) AS {c}" if c in _SMALL else c)
    return "SELECT " + ", ".join(cols) + " FROM fact"


# The fact with warehouse types, as loads into the warehouse leave it.
WAREHOUSE_FACT_SQL = with_fact(_warehouse_select())

PARQUET_WAREHOUSE_FACT_SQL = f"WITH fact AS ({FACT_KEEPING_COMMAS_SQL})\n{_warehouse_select()}"

STAGED_EXPORT_SQL = f"""
SELECT * EXCLUDE (batch_date) REPLACE (batch_date AS date, {", ".join(f"{s} = 1 AS {s}" for s in SKILLS)})
FROM ({WAREHOUSE_FACT_SQL})
"""

REFRESHED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS table_rows, {postings} AS postings FROM ({sql})"
    for name, postings, sql in (
        ("companies", "CAST(coalesce(sum(postings), 0) AS BIGINT)", COMPANY_SUMMARY_SQL),
        ("requirements", "CAST(coalesce(sum(postings), 0) AS BIGINT)", REQUIREMENT_TREND_SQL),
        ("salaries", "CAST(coalesce(sum(postings), 0) AS BIGINT)", SALARY_TREND_SQL),
        ("postings", "count(*)", DENORMALIZE_STAR_SQL),
    ))

SALARY_BY_COMPANY_SIZE_SQL = with_fact(f"""
SELECT z.size, x.experience, count(*) AS postings, count(f.averagesalary) AS salaried_postings,
       {_median('f.averagesalary')} AS median_salary
FROM fact f LEFT JOIN dim_size z ON z.sizekey = f.sizekey
LEFT JOIN dim_experience x ON x.experiencekey = f.experiencekey
GROUP BY z.size, x.experience
""")

WEEKLY_SKILL_SHARE_BY_STATE_SQL = with_fact(f"""
SELECT week_start, stateabbrev, skill, postings, mentions, mentions / postings AS share FROM (
  SELECT CAST(date_trunc('week', f.batch_date) AS DATE) AS week_start, s.stateabbrev,
         count(*) AS postings, {", ".join(f"sum(f.{k}) AS {k}" for k in SKILLS)}
  FROM fact f LEFT JOIN dim_states s ON s.statekey = f.statekey
  GROUP BY 1, 2
) UNPIVOT INCLUDE NULLS (mentions FOR skill IN ({", ".join(SKILLS)}))
""")

UNMATCHED_LABELS_SQL = f"WITH e AS ({ENRICHED_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{column}' AS column_name, {column} AS value, count(*) AS postings FROM e "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {label} FROM {table} WHERE {label} IS NOT NULL) "
    f"GROUP BY {column}"
    for table, _, label, column, conform in _LOOKUPS if conform)

REPOSTED_ROLES_SQL = f"""
WITH roles AS (
  SELECT trim(replace(split_part(companyname, chr(10), 1), ',', '')) AS companyname, jobtitle, joblocation, batch_date
  FROM ({CLEAN_SQL})
), days AS (
  SELECT companyname, jobtitle, joblocation, batch_date, count(*) AS n,
         batch_date - lag(batch_date) OVER (
           PARTITION BY companyname, jobtitle, joblocation ORDER BY batch_date) AS gap
  FROM roles WHERE companyname IS NOT NULL AND jobtitle IS NOT NULL AND joblocation IS NOT NULL
  GROUP BY companyname, jobtitle, joblocation, batch_date
)
SELECT companyname, jobtitle, joblocation, CAST(sum(n) AS BIGINT) AS postings, count(*) AS days,
       min(batch_date) AS first_day, max(batch_date) AS last_day, CAST(max(gap) AS INTEGER) AS longest_gap
FROM days GROUP BY companyname, jobtitle, joblocation HAVING count(*) > 1
"""

ROUTE_LANDED_FILES_SQL = """
WITH keys AS (
  SELECT DISTINCT source_file, url_decode(replace(source_file, '+', ' ')) AS key FROM raw_postings
), names AS (
  SELECT source_file, split_part(regexp_extract(key, '[^/]*$'), '.', 1) AS raw_table FROM keys WHERE suffix(key, '.json')
), dated AS (
  SELECT *, CAST(TRY_STRPTIME(nullif(regexp_extract(substring(raw_table, 5), '^[0-9]{8}'), ''), '%Y%m%d') AS DATE)
    AS batch_date
  FROM names
)
SELECT source_file, raw_table, 'Clean_' || substring(raw_table, 5) AS clean_table, batch_date,
       batch_date IS NULL AS quarantined
FROM dated
"""

# Per-day skill counts, the day grain of the skill trend.
DAILY_SKILL_COUNTS_SQL = with_fact(f"""
SELECT period_start, skill, postings, mentions, mentions / postings AS share FROM (
  SELECT batch_date AS period_start, count(*) AS postings, {", ".join(f"sum({s}) AS {s}" for s in SKILLS)}
  FROM fact GROUP BY 1
) UNPIVOT (mentions FOR skill IN ({", ".join(SKILLS)}))
""")


COMPANY_NAME_VARIANTS_SQL = with_fact(r"""
, names AS (
  SELECT companyname, count(*) AS n,
         trim(regexp_replace(' ' || array_to_string(
              regexp_extract_all(lower(companyname), '[\p{L}\p{N}]+'), ' '),
              '( (inc|llc|corp|corporation|co|ltd|gmbh))+$', '')) AS form
  FROM fact GROUP BY companyname
)
SELECT companyname, form, count(*) OVER (PARTITION BY form) AS variants,
       sum(n) OVER (PARTITION BY form) AS postings
FROM names
""")

_DIM_KEY_LABEL = (
    ("dim_cities", "citykey", "cityname"), ("dim_states", "statekey", "statename"),
    ("dim_size", "sizekey", "size"), ("dim_type", "typekey", "type"),
    ("dim_revenue", "revenuekey", "revenue"), ("dim_sector", "sectorkey", "sector"),
    ("dim_industry", "industrykey", "industry"), ("dim_education", "educationkey", "education"),
    ("dim_experience", "experiencekey", "experience"),
)

# Dimension files loaded into empty typed tables: every source row once.
LOAD_DIMENSION_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS SMALLINT) AS key, CAST({lab} AS VARCHAR) AS label FROM {t}"
    for t, k, lab in _DIM_KEY_LABEL)

_WIDTHS = (
    ("dim_cities", "citykey", "cityname", 16), ("dim_cities", "citykey", "stateabbrev", 15),
    ("dim_cities", "citykey", "statename", 20), ("dim_states", "statekey", "statename", 20),
    ("dim_states", "statekey", "stateabbrev", 15), ("dim_size", "sizekey", "size", 23),
    ("dim_type", "typekey", "type", 15), ("dim_revenue", "revenuekey", "revenue", 32),
    ("dim_sector", "sectorkey", "sector", 32), ("dim_industry", "industrykey", "industry", 40),
    ("dim_education", "educationkey", "education", 15),
    ("dim_experience", "experiencekey", "experience", 15),
)

# Stored dimensions hold typed keys, so only text widths can be exceeded.
DIMENSION_LOAD_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key, '{c}' AS column_name, "
    f"{c} AS value, 'too long' AS reason FROM {t} WHERE length({c}) > {w}"
    for t, k, c, w in _WIDTHS)

_CURRENT_FILES = """
WITH latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM raw_postings GROUP BY source_file
), current AS (
  SELECT DISTINCT ON (r.source_file, r.landed_at, r.record_no) r.*
  FROM raw_postings r JOIN latest l ON r.source_file = l.source_file AND r.landed_at = l.landed_at
  WHERE suffix(r.source_file, '.json')
)
"""

READ_RAW_LANDING_SQL = _CURRENT_FILES + f"""
SELECT * FROM (
  SELECT source_file,
         CAST(TRY_STRPTIME(nullif(regexp_extract(source_file, 'Raw_([0-9]{{8}})', 1), ''), '%Y%m%d') AS DATE)
           AS batch_date,
         {", ".join(f'"{f}"' for f in RAW_FIELDS)}
  FROM current
) WHERE batch_date IS NOT NULL
"""

REGISTER_LANDING_TABLES_SQL = _CURRENT_FILES + f"""
SELECT {", ".join(
    (f'CASE WHEN isnan(TRY_CAST("{f}" AS DOUBLE)) THEN NULL ELSE TRY_CAST("{f}" AS DOUBLE) END AS {f.lower()}'
     if f == "CompanyRating" else
     f'CASE WHEN regexp_full_match("{f}", \'[0-9]+\') THEN TRY_CAST("{f}" AS BIGINT) END AS {f.lower()}'
     if f == "CompanyYearFounded" else f'"{f}" AS {f.lower()}')
    for f in RAW_FIELDS)}
FROM current
"""

LOCATE_POSTINGS_SQL = f"""
WITH clean AS ({CLEAN_SQL}),
salaries AS (
  SELECT joblocation, ({_bound('lo_text')} + {_bound('hi_text')}) / 2 AS averagesalary
  FROM (SELECT joblocation, trim(split_part({_SALARY}, ' - ', 1), ' ') AS lo_text,
               trim(string_split({_SALARY}, ' - ')[-1], ' ') AS hi_text FROM clean)
), places AS (
  SELECT *, lower({_strip('cityname')}) AS city, lower({_strip('stateabbrev')}) AS abbrev,
         lower({_strip('statename')}) AS state,
         row_number() OVER (ORDER BY citykey NULLS LAST, cityname NULLS LAST, stateabbrev NULLS LAST,
                            lat NULLS LAST, lon NULLS LAST, city_pop2019 NULLS LAST) AS place
  FROM dim_cities
), named AS (
  SELECT joblocation, lower({_strip("string_split(joblocation, ',')[CASE WHEN contains(joblocation, ',') THEN -2 ELSE -1 END]")}) AS city,
         CASE WHEN contains(joblocation, ',') THEN
           nullif(lower({_strip("string_split(joblocation, ',')[-1]")}), '') END AS state
  FROM (SELECT DISTINCT joblocation FROM salaries)
), located AS (
  SELECT n.joblocation, coalesce(
    CASE WHEN n.state IS NOT NULL THEN
           (SELECT min(place) FROM places p WHERE p.city = n.city AND (p.abbrev = n.state OR p.state = n.state))
         WHEN (SELECT count(DISTINCT coalesce('=' || p.abbrev, 'none')) FROM places p WHERE p.city = n.city) = 1 THEN
           (SELECT min(place) FROM places p WHERE p.city = n.city) END,
    (SELECT min(place) FROM places WHERE city = 'other / unknown')) AS place
  FROM named n
)
SELECT CAST(p.citykey AS INTEGER) AS citykey, p.cityname, p.stateabbrev, p.lat, p.lon, p.city_pop2019 AS population,
       count(*) AS postings, count(averagesalary) AS salaried_postings, avg(averagesalary) AS mean_salary
FROM salaries s JOIN located l ON s.joblocation IS NOT DISTINCT FROM l.joblocation LEFT JOIN places p ON p.place = l.place
GROUP BY ALL
"""

KEYWORD_MATCH_AUDIT_SQL = f"""
WITH clean AS (SELECT row_number() OVER () AS id, jobdescription, jobtitle FROM ({CLEAN_SQL})),
keywords(classifier, keyword) AS (VALUES {", ".join(
    f"({_quote(c)}, {_quote(k)})" for c, found in (
        ("skill", SKILLS), ("education", [k for _, ks in EDUCATION_TIERS for k in ks]),
        ("experience", [k for _, ks in EXPERIENCE_TIERS for k in ks])) for k in found)}),
words AS (
  SELECT DISTINCT id, source, unnest(regexp_extract_all(lower(body), '[\\p{{L}}\\p{{Nd}}]+')) AS word
  FROM (SELECT id, 'title' AS source, jobtitle AS body FROM clean
        UNION ALL SELECT id, 'description', jobdescription FROM clean)
), hits AS (
  SELECT id, classifier, keyword, word, count(*) OVER (PARTITION BY id, classifier, keyword) AS n
  FROM words JOIN keywords ON contains(word, keyword) AND (source = 'title') = (classifier = 'experience')
)
SELECT classifier, keyword, word, word = keyword AS whole_word, count(*) AS postings,
       count(*) FILTER (WHERE n = 1) AS sole_postings
FROM hits GROUP BY classifier, keyword, word
"""

COMPANY_HISTORY_SQL = f"""
WITH postings AS (SELECT * FROM ({ENRICHED_SQL}) WHERE companyname IS NOT NULL),
days AS (SELECT DISTINCT companyname, batch_date FROM postings),
{", ".join(f"""{a}_days AS (
  SELECT companyname, batch_date, {a} FROM postings WHERE {a} IS NOT NULL GROUP BY companyname, batch_date, {a}
  QUALIFY row_number() OVER (PARTITION BY companyname, batch_date ORDER BY count(*) DESC, {a}) = 1
)""" for a in ("companysize", "companytype", "companysector", "companyindustry", "companyrevenue"))},
filled AS (
  SELECT companyname, batch_date, {", ".join(
    f"last_value({a} IGNORE NULLS) OVER (PARTITION BY companyname ORDER BY batch_date) AS {a}"
    for a in ("companysize", "companytype", "companysector", "companyindustry", "companyrevenue"))}
  FROM days {" ".join(f"LEFT JOIN {a}_days USING (companyname, batch_date)"
    for a in ("companysize", "companytype", "companysector", "companyindustry", "companyrevenue"))}
), starts AS (
  SELECT * FROM filled
  QUALIFY row(companysize, companytype, companysector, companyindustry, companyrevenue) IS DISTINCT FROM
          lag(row(companysize, companytype, companysector, companyindustry, companyrevenue))
            OVER (PARTITION BY companyname ORDER BY batch_date)
)
SELECT companyname, CAST(row_number() OVER w AS INTEGER) AS version, companysize, companytype, companysector,
       companyindustry, companyrevenue, batch_date AS valid_from, CAST(lead(batch_date) OVER w - 1 AS DATE) AS valid_to
FROM starts WINDOW w AS (PARTITION BY companyname ORDER BY batch_date)
"""


def _profile_sql(zone: str, rows: str, columns) -> str:
    """One row per (name, type) of ``columns`` over the query ``rows``."""
    def column(position, name, kind):
        text = kind == "string"
        return (f"SELECT '{zone}' AS zone, {position} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
                f"count(*) AS table_rows, count(*) - count({name}) AS null_values, "
                + (f"count(*) FILTER (WHERE {_strip(name)} = '')" if text else "0") + " AS blank_values, "
                f"count(DISTINCT {name}) AS distinct_values, "
                + (f"CAST(max(length({name})) AS INTEGER)" if text else "NULL") + f" AS longest_text FROM {zone}_rows")
    parts = "\nUNION ALL\n".join(column(i, *c) for i, c in enumerate(columns, 1))
    return f"SELECT * FROM (WITH {zone}_rows AS MATERIALIZED ({rows})\n{parts})"


_NUMBERS = {"companyrating": "double", "minsalary": "double", "maxsalary": "double", "averagesalary": "double",
            "batch_date": "date"}
_TEXTS = ("date", "companyname", "easyapply")

PROFILE_ZONES_SQL = "\nUNION ALL\n".join((
    _profile_sql("raw", REGISTER_LANDING_TABLES_SQL, [
        (f.lower(), {"CompanyRating": "double", "CompanyYearFounded": "bigint"}.get(f, "string")) for f in RAW_FIELDS]),
    _profile_sql("clean", CLEAN_SQL, [
        (c, _NUMBERS.get(c, "string")) for c in (*[f.lower() for f in RAW_FIELDS], "date", "batch_date")]),
    _profile_sql("curated", FACT_SQL, [
        (c, "string" if c in _TEXTS else _NUMBERS.get(c, "int")) for c in (*FACT_COLUMNS, "batch_date")]),
))

REFERENCE_SQL = {
    "enrich_postings": ENRICHED_SQL,
    "build_star_fact": FACT_SQL,
    "company_summary": COMPANY_SUMMARY_SQL,
    "salary_trend": SALARY_TREND_SQL,
    "skill_demand_trend": SKILL_DEMAND_TREND_SQL,
    "seniority_salary_summary": SENIORITY_SALARY_SUMMARY_SQL,
    "slice_by_dimensions": SLICE_BY_DIMENSIONS_SQL,
    "requirement_trend": REQUIREMENT_TREND_SQL,
    "top_hiring_companies": TOP_HIRING_COMPANIES_SQL,
    "new_companies_per_month": NEW_COMPANIES_PER_MONTH_SQL,
    "remote_share_trend": REMOTE_SHARE_TREND_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "daily_posting_counts": DAILY_POSTING_COUNTS_SQL,
    "education_experience_matrix": EDUCATION_EXPERIENCE_MATRIX_SQL,
    "salary_by_state": SALARY_BY_STATE_SQL,
    "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
    "salary_by_skill": SALARY_BY_SKILL_SQL,
    "skill_demand_by_state": SKILL_DEMAND_BY_STATE_SQL,
    "skill_rank_by_experience": SKILL_RANK_BY_EXPERIENCE_SQL,
    "company_salary_rank": COMPANY_SALARY_RANK_SQL,
    "date_dimension": DATE_DIMENSION_SQL,
    "repeated_postings": REPEATED_POSTINGS_SQL,
    "description_search": DESCRIPTION_SEARCH_SQL,
    "filter_by_skills": FILTER_BY_SKILLS_SQL,
    "denormalize_star": DENORMALIZE_STAR_SQL,
    "rolling_skill_share": ROLLING_SKILL_SHARE_SQL,
    "skill_share_change": SKILL_SHARE_CHANGE_SQL,
    "reconcile_zones": RECONCILE_ZONES_SQL,
    "late_landings": LATE_LANDINGS_SQL,
    "company_name_variants": COMPANY_NAME_VARIANTS_SQL,
    "salary_by_company_size": SALARY_BY_COMPANY_SIZE_SQL,
    "weekly_skill_share_by_state": WEEKLY_SKILL_SHARE_BY_STATE_SQL,
    "unmatched_labels": UNMATCHED_LABELS_SQL,
    "reposted_roles": REPOSTED_ROLES_SQL,
    "route_landed_files": ROUTE_LANDED_FILES_SQL,
    "locate_postings": LOCATE_POSTINGS_SQL,
    "keyword_match_audit": KEYWORD_MATCH_AUDIT_SQL,
    "profile_zones": PROFILE_ZONES_SQL,
}

# Jobs whose written and read-back result equals one of the queries above.
WRITTEN_RESULTS_SQL = {
    "load_fact_from_parquet": PARQUET_WAREHOUSE_FACT_SQL,
    "stage_fact_export": STAGED_EXPORT_SQL,
    "refresh_dashboard_tables": REFRESHED_TABLES_SQL,
    "merge_company_summary": COMPANY_SUMMARY_SQL,
    "company_history": COMPANY_HISTORY_SQL,
    "load_dimension_files": LOAD_DIMENSION_FILES_SQL,
    "dimension_load_errors": DIMENSION_LOAD_ERRORS_SQL,
    "read_raw_landing": READ_RAW_LANDING_SQL,
    "register_landing_tables": REGISTER_LANDING_TABLES_SQL,
}
