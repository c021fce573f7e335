"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact integer type for sums that may exceed 64 bits at scale.
EXACT = "decimal(38,0)"

# Labels of the cost audit log: a decrease, and an increase (also used for an
# unchanged or unknown cost).
COST_DECREASE = "koltseg csokkentese"
COST_INCREASE = "koltseg novelese"

# Gender codes of the people table: woman, man.
GENDER_CODES = ("no", "ferfi")


def as_exact(col: Column | str) -> Column:
    """Cast to an exact 38-digit integer so sums and products cannot overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def tdiv(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero; null when the divisor is 0 or null."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def popularity_tier(screenings: Column) -> Column:
    """Popularity 1 to 5 from a distinct screening count.

    0 to 2 screenings give 1, 3 gives 2, 4 or 5 give 3, 6 gives 4, 7 or more 5.
    """
    return (
        F.when(screenings <= 2, F.lit(1))
        .when(screenings == 3, F.lit(2))
        .when(screenings <= 5, F.lit(3))
        .when(screenings == 6, F.lit(4))
        .otherwise(F.lit(5))
        .cast("int")
    )


def cost_action(old_cost: Column, new_cost: Column) -> Column:
    """Audit label: a decrease only when the old cost is strictly greater."""
    return F.when(old_cost > new_cost, F.lit(COST_DECREASE)).otherwise(F.lit(COST_INCREASE))


def year_age(birth_date: Column, as_of: Column) -> Column:
    """Calendar-year age: the difference of the years, ignoring birthdays."""
    return (F.year(as_of) - F.year(birth_date)).cast("int")


def exact_age(birth_date: Column, as_of: Column) -> Column:
    """Whole years completed by ``as_of``.

    A birthday on 29 February falls on 1 March in other years, so the birthday
    has passed when (month, day) of ``as_of`` is at least that of the birthday,
    with 29 February compared as 1 March outside leap years.
    """
    years = F.year(as_of) - F.year(birth_date)
    b_month = F.month(birth_date)
    b_day = F.dayofmonth(birth_date)
    leap_as_of = F.dayofmonth(F.last_day(F.make_date(F.year(as_of), F.lit(2), F.lit(1)))) == 29
    feb29 = (b_month == 2) & (b_day == 29)
    eff_month = F.when(feb29 & ~leap_as_of, F.lit(3)).otherwise(b_month)
    eff_day = F.when(feb29 & ~leap_as_of, F.lit(1)).otherwise(b_day)
    a_month = F.month(as_of)
    a_day = F.dayofmonth(as_of)
    before = (a_month < eff_month) | ((a_month == eff_month) & (a_day < eff_day))
    return (years - F.when(before, F.lit(1)).otherwise(F.lit(0))).cast("int")


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables whose rows with an equal key are exact copies.

    The aggregation is partial on the map side, so repeated rows are removed
    before the shuffle.
    """
    return df.dropDuplicates(list(keys))
