"""Application categories from (app_type, app_subtype) codes.

A category lists whole application types (``ALL``) and types restricted to
some subtypes.  'other' takes the types in ``OTHER_TYPES`` and, for the
types in ``OTHER_SUBTYPED``, every subtype that no category lists for that
type.  Subtypes in ``ALSO_OTHER`` are listed (as social) and still count as
other unless categories are made exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = None

# Category code book: app_type -> the app_subtype codes it covers (ALL = every subtype).
CATEGORIES: dict[str, dict[int, tuple[int, ...] | None]] = {
    "shopping": {
        9: ALL,
        15: (3, 6, 8, 11, 14, 15, 16, 26, 64, 69, 70, 71, 81, 91, 92, 93, 97, 98, 101, 102, 104),
        17: (2, 98),
    },
    "news": {
        2: (2, 19, 34, 44, 45, 46, 47, 48, 53, 54, 56, 57, 58, 59, 60, 62, 63),
        15: (30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 47,
             76, 77, 78, 79, 80),
    },
    "games": {
        8: ALL,
        15: (117, 118, 119, 120, 121, 122, 123, 124, 125, 126),
        17: (32, 85),
    },
    "video": {
        5: ALL,
        12: (2, 6, 7, 10, 11, 12, 15, 21, 22, 23, 25),
        17: (30, 51, 99),
        19: (52, 76, 111),
    },
    "social": {
        1: ALL, 3: ALL, 11: ALL, 13: ALL, 14: ALL,
        17: (3, 19, 28, 71, 76, 81, 92),
        19: (18, 119),
    },
}
OTHER_TYPES = (4, 6, 7, 10, 16, 18)     # whole types counted as other
OTHER_SUBTYPED = (2, 12, 15, 17, 19)    # types whose unlisted subtypes count as other
ALSO_OTHER = {19: (18, 119)}            # listed subtypes that also count as other

CATEGORY_ORDER = ("shopping", "news", "games", "video", "social", "other")


def _codes_sql(codes) -> str:
    return ", ".join(str(c) for c in sorted(codes))


def category_sql(rules: Mapping[int, tuple[int, ...] | None], t: str = "t", st: str = "st") -> str:
    """SQL predicate for one category over type column ``t`` and subtype ``st``."""
    terms = [
        f"({t} = {k})" if codes is ALL else f"({t} = {k} AND {st} IN ({_codes_sql(codes)}))"
        for k, codes in rules.items()
    ]
    return " OR ".join(terms) or "false"


def other_sql(t: str = "t", st: str = "st", exclusive: bool = False,
              null_subtype_is_other: bool = False,
              categories: Mapping[str, Mapping[int, tuple[int, ...] | None]] = CATEGORIES) -> str:
    """SQL predicate for the 'other' category.

    ``null_subtype_is_other`` makes a missing subtype fall outside every
    list (so it counts as other for the subtyped types); by default a NULL
    subtype matches no subtype rule and counts nowhere.
    """
    terms = []
    for k in (*OTHER_TYPES, *OTHER_SUBTYPED):
        rules = [types[k] for types in categories.values() if k in types]
        if any(codes is ALL for codes in rules):
            continue
        listed = {code for codes in rules for code in codes}
        if not exclusive:
            listed -= set(ALSO_OTHER.get(k, ()))
        outside = f"{st} NOT IN ({_codes_sql(listed)})" if listed else "true"
        if null_subtype_is_other or k in OTHER_TYPES:
            outside = f"coalesce({outside}, true)"
        terms.append(f"({t} = {k} AND {outside})")
    return " OR ".join(terms) or "false"


def category_flags(t: str = "t", st: str = "st", exclusive: bool = False,
                   null_subtype_is_other: bool = False,
                   categories: Mapping[str, Mapping[int, tuple[int, ...] | None]] = CATEGORIES) -> list[Column]:
    """Six non-NULL boolean columns ``is_<category>`` over integer code columns
    named ``t`` (type) and ``st`` (subtype).  Each predicate is one SQL
    expression, so the long code lists cost one call to build."""
    cols = [
        F.expr(f"coalesce({category_sql(categories[c], t, st)}, false)").alias(f"is_{c}")
        for c in CATEGORY_ORDER[:-1]
    ]
    other = other_sql(t, st, exclusive, null_subtype_is_other, categories)
    cols.append(F.expr(f"coalesce({other}, false)").alias("is_other"))
    return cols
