"""Salary text to annual figures.

The board shows salaries as text such as ``$80K - $120K (Jobboard est.)`` or
``Employer Provided Salary:$45.50 - $60.00 Per Hour``. The rules are kept exactly as
the warehouse has always applied them, quirks included:

1. the two source labels are removed; no other label is recognised;
2. the text is cut at the first `` Per Hour`` and every ``$`` is removed;
3. the first and last `` - `` tokens are the bounds (not reordered);
4. a bound ending in ``K`` has each ``K`` replaced by the text ``000``
   (so ``92.5K`` reads as 92.5), any other bound is multiplied by 2080;
5. a bound that is not a number is NULL; the average is the midpoint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import first_token, last_token, to_number
from jobmart.vocab import HOURS_PER_YEAR, SALARY_LABELS


def salary_core(c: Column) -> Column:
    """Salary text without labels, hourly suffix and dollar signs."""
    for label in SALARY_LABELS:
        c = F.replace(c, F.lit(label), F.lit(""))
    c = F.substring_index(c, " Per Hour", 1)
    return F.replace(c, F.lit("$"), F.lit(""))


def annual_bound(bound: Column) -> Column:
    """One bound in dollars per year, by the K / hourly rule."""
    thousands = to_number(F.replace(bound, F.lit("K"), F.lit("000")))
    hourly = to_number(bound) * F.lit(HOURS_PER_YEAR)
    return F.when(bound.endswith("K"), thousands).otherwise(hourly)


def salary_columns(salary_text: Column) -> dict[str, Column]:
    """minsalary, maxsalary and averagesalary expressions for a salary column."""
    core = salary_core(salary_text)
    lo = annual_bound(first_token(core, " - "))
    hi = annual_bound(last_token(core, " - "))
    return {"minsalary": lo, "maxsalary": hi, "averagesalary": (lo + hi) / 2}
