"""Price categories and admission groups.

The classification logic is defined as SQL strings, so that the DataFrame operators and the SQL
function share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring

from wardledger.functions.parsing import quoted
from wardledger.rules import AS_WRITTEN, PricingRules

# Required flags for each category, in priority order. A spell gets the first matching category.
CATEGORY_FLAGS = {
    "ssem": ("is_emergency", "is_under_19", "is_under_2_days", "is_ssem_code"),
    "non-elective": ("is_emergency",),
    "daycase": ("is_planned", "is_same_day", "is_day_class"),
    "outpatient": ("is_planned", "is_same_day"),
    "ord-elective": ("is_planned",),
    "other": (),
}
CATEGORIES = tuple(CATEGORY_FLAGS)
ADMISSION_GROUPS = ("emergency", "planned", "other")


def _coalesce_to_false(conditions: Mapping[str, str]) -> dict[str, str]:
    return {
        flag: f"coalesce({condition}, false)" for flag, condition in conditions.items()
    }


def _in_list_sql(value: str, codes: Sequence[str]) -> str:
    return f"{value} IN ({', '.join(map(quoted, codes))})"


def admission_flags(rules: PricingRules, admimeth: str = "admimeth") -> dict[str, str]:
    """Return SQL expressions for the admission method flags."""
    return _coalesce_to_false(
        {
            "is_emergency": _in_list_sql(admimeth, rules.emergency_methods),
            "is_planned": _in_list_sql(admimeth, rules.planned_methods),
        }
    )


def stay_flags(rules: PricingRules, ssem_valid: str = "ssem_valid") -> dict[str, str]:
    """Return SQL expressions for the age, SSEM code, length of stay and patient class flags."""
    return _coalesce_to_false(
        {
            "is_under_19": f"admiage < {rules.adult_age}",
            "is_ssem_code": f"{ssem_valid} = 'YES'",
            "is_under_2_days": f"speldur < {rules.short_stay_days}",
            "is_same_day": "speldur = 0",
            "is_day_class": f"classpat = {rules.day_case_class}",
        }
    )


def category_sql(flags: Mapping[str, str] | None = None) -> str:
    """Build the category CASE expression from the flag columns, or from ``flags`` SQL if given."""
    branches = []
    for category, required_flags in CATEGORY_FLAGS.items():
        predicates = [flags[flag] if flags else flag for flag in required_flags]
        condition = f"WHEN {' AND '.join(predicates)} THEN" if predicates else "ELSE"
        branches.append(f"{condition} {quoted(category)}")
    return f"CASE {' '.join(branches)} END"


def admission_group(rules: PricingRules = AS_WRITTEN) -> Column:
    """Classify the ``admimeth`` column as ``emergency``, ``planned`` or ``other``."""
    flags = admission_flags(rules)
    return expr(
        f"CASE WHEN {flags['is_emergency']} THEN 'emergency'"
        f" WHEN {flags['is_planned']} THEN 'planned' ELSE 'other' END"
    )


def is_emergency(rules: PricingRules = AS_WRITTEN) -> Column:
    """Return whether the ``admimeth`` column is an emergency admission method."""
    return expr(admission_flags(rules)["is_emergency"])


def hrg_chapter() -> Column:
    """Return the HRG chapter, which is the first character of the ``hrgcode`` column."""
    return substring("hrgcode", 1, 1)
