"""Through which words the skill, education and seniority keywords match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.vocab import EDUCATION_TIERS, EXPERIENCE_TIERS, SKILLS

# What each classifier seeks, and in which column.
SOUGHT = {
    "skill": ("jobdescription", SKILLS),
    "education": ("jobdescription", tuple(k for _, keywords in EDUCATION_TIERS for k in keywords)),
    "experience": ("jobtitle", tuple(k for _, keywords in EXPERIENCE_TIERS for k in keywords)),
}


def words_of(text: Column) -> Column:
    """The different words of a text: longest runs of letters and decimal digits, lower-cased."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"))


def keyword_hits(postings: DataFrame, keep=()) -> DataFrame:
    """``hits``, the words of each posting that hold a keyword, and the columns that ``keep`` names.

    A hit tells its classifier, keyword and word, and whether it is the only one of that keyword.
    """
    columns = {column: [k for c, keywords in SOUGHT.values() if c == column for k in keywords]
               for column, _ in SOUGHT.values()}
    # Few words hold any keyword; only these are compared with each.
    near = postings.select(*keep, *[
        F.filter(words_of(F.col(column)), lambda w: w.rlike("|".join(keywords))).alias(f"_{column}")
        for column, keywords in columns.items()
    ])

    def hits(classifier: str, column: str, keyword: str) -> Column:
        words = F.filter(F.col(f"_{column}"), lambda w: F.contains(w, F.lit(keyword)))
        return F.transform(words, lambda w: F.struct(
            F.lit(classifier).alias("classifier"), F.lit(keyword).alias("keyword"), w.alias("word"),
            (F.size(words) == 1).alias("sole")))

    found = [F.coalesce(hits(classifier, column, k), F.array()) for classifier, (column, keywords) in SOUGHT.items() for k in keywords]
    return near.select(*keep, F.flatten(F.array(*found)).alias("hits"))


def keyword_match_audit(hits: DataFrame) -> DataFrame:
    """Per keyword and word that holds it: the postings with that word, and those matched by it alone."""
    return hits.select(F.inline("hits")).groupBy("classifier", "keyword", "word").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("sole").alias("sole_postings"),
    ).select("classifier", "keyword", "word", (F.col("keyword") == F.col("word")).alias("whole_word"),
             "postings", "sole_postings")
