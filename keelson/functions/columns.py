"""Column expressions shared by batch, streaming and saved-model code.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation and fold into a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.presets import RARE_TITLE, TITLE_CODES, TITLE_DEFAULT_CODE, TITLE_GROUPS

# First "title" after a comma, up to the next full stop.  (?U) makes \s cover
# all Unicode white space (tab and no-break space included).
TITLE_PATTERN = r"(?U),\s*([^.]+)\."
EDGE_SPACE = r"(?U)^\s+|\s+$"


def q(name: str) -> str:
    """Back-quote a column name so dots and odd characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def col_or(columns: list[str], name: str, default) -> Column:
    """The column if the frame has it, else a literal default."""
    return F.col(q(name)) if name in columns else F.lit(default)


def map_literal(mapping: Mapping) -> Column:
    """A MapType literal; Catalyst folds lookups into it."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def round_half_even(x: Column, places: int) -> Column:
    """Scale, round half to even, unscale: roundHalfEven(x * 10^p) / 10^p in doubles."""
    scale = float(10 ** places)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def title_raw(name: Column) -> Column:
    """Title between the first comma and the next full stop, trimmed; NULL if none."""
    found = F.regexp_extract(name, TITLE_PATTERN, 1)
    trimmed = F.regexp_replace(found, EDGE_SPACE, "")
    return F.nullif(trimmed, F.lit(""))


def title_group(raw: Column) -> Column:
    """Group a raw title: common ones kept or merged, anything else (NULL too) Rare."""
    return F.coalesce(F.try_element_at(map_literal(TITLE_GROUPS), raw), F.lit(RARE_TITLE))


def title_code(group: Column) -> Column:
    """Integer code of a title group; an unknown group takes the Rare code."""
    return F.coalesce(
        F.try_element_at(map_literal(TITLE_CODES), group), F.lit(TITLE_DEFAULT_CODE)
    ).cast("int")


def family_size(sibsp: Column, parch: Column) -> Column:
    """SibSp + Parch + 1; NULL when either is NULL."""
    return (sibsp + parch + F.lit(1)).cast("int")


def is_alone(size: Column) -> Column:
    """1 when the family size is exactly 1, else 0 (NULL size included)."""
    return F.when(size == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def fare_per_person(fare: Column, size: Column) -> Column:
    """Fare / FamilySize to 4 places, half to even; NULL for a NULL or zero divisor."""
    return round_half_even(F.try_divide(fare.cast("double"), size.cast("double")), 4)


def make_name(sex: Column, age: Column) -> Column:
    """Placeholder name whose title is inferred from sex and age; NULL age is adult."""
    male = sex == F.lit("male")
    title = (
        F.when(male & (age < 15), F.lit("Master"))
        .when(male, F.lit("Mr"))
        .when(age < 18, F.lit("Miss"))
        .otherwise(F.lit("Mrs"))
    )
    return F.concat(F.lit("Doe, "), title, F.lit(". Placeholder"))


def encode_strict(c: Column, codes: Mapping[str, int], name: str) -> Column:
    """Map a value to its code; any other value or NULL raises an error when evaluated."""
    code = F.try_element_at(map_literal(codes), c)
    message = F.concat(
        F.lit(f"unexpected {name} value: "), F.coalesce(c.cast("string"), F.lit("NULL"))
    )
    return F.when(code.isNotNull(), code).otherwise(F.raise_error(message)).cast("int")


def encode_lenient(c: Column, codes: Mapping[str, int], default: int) -> Column:
    """Map a value to its code; anything unknown (or NULL) takes the default."""
    return F.coalesce(F.try_element_at(map_literal(codes), c), F.lit(default)).cast("int")
