"""Keyword classifiers over lower-cased text.

Matching is plain substring search without word boundaries: the first tier with a
keyword anywhere in the text wins, so "Data Engineer" counts as Entry (it contains
"i") and "scalable" sets the scala flag. NULL text gives the fallback label or 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.vocab import FALLBACK_LABEL


def mentions_any(lowered: Column, keywords) -> Column:
    """True when any keyword is a substring of the (already lower-cased) text."""
    cond = None
    for kw in keywords:
        hit = F.contains(lowered, F.lit(kw))
        cond = hit if cond is None else (cond | hit)
    return cond


def first_tier(lowered: Column, tiers) -> Column:
    """Label of the first tier whose keyword occurs in the text, else the fallback."""
    out = None
    for label, keywords in tiers:
        cond = F.coalesce(mentions_any(lowered, keywords), F.lit(False))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(FALLBACK_LABEL)


def flag(lowered: Column, keyword: str) -> Column:
    """1 when the keyword occurs in the text, else 0 (also for NULL text)."""
    return F.when(F.contains(lowered, F.lit(keyword)), 1).otherwise(0)
