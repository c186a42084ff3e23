"""Rule sets for classifying and pricing spells."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import NamedTuple


class PriceBasis(NamedTuple):
    """Tariff columns used to price a category. Without a trim point, the price is flat."""

    price: str
    trim_point: str | None = None


@dataclass(frozen=True)
class PricingRules:
    """Pricing policy settings that are not derived from the input data.

    ``daycase_overrides`` maps a tariff year to a day-case price, which overrides the price sheet
    wherever that year's sheet has no combined price.
    """

    name: str
    price_basis: Mapping[str, PriceBasis]
    daycase_overrides: Mapping[int, Decimal] = field(default_factory=dict)
    # Admission method codes.
    emergency_methods: tuple[str, ...] = (
        "21",
        "22",
        "23",
        "24",
        "25",
        "28",
        "2A",
        "2B",
        "2C",
        "2D",
    )
    planned_methods: tuple[str, ...] = ("11", "12", "13")
    # Exclusive upper bounds on age and length of stay for a short-stay emergency.
    adult_age: int = 19
    short_stay_days: int = 2
    # Patient class code for a day case.
    day_case_class: int = 2


# The rules as currently applied, including two apparent bugs: a short-stay emergency is paid
# the ordinary elective price, and in 2018 a day case without a combined price is paid 1.
AS_WRITTEN = PricingRules(
    name="written",
    price_basis={
        "ssem": PriceBasis("trf_oelec", "trim_oelec"),
        "non-elective": PriceBasis("trf_nelec", "trim_nelec"),
        "daycase": PriceBasis("trf_dayc"),
        "outpatient": PriceBasis("trf_outp"),
        "ord-elective": PriceBasis("trf_oelec", "trim_oelec"),
        "other": PriceBasis("trf_oelec", "trim_oelec"),
    },
    daycase_overrides={2018: Decimal(1)},
)

# The same rules with both bugs fixed.
CORRECTED = replace(
    AS_WRITTEN,
    name="corrected",
    price_basis={**AS_WRITTEN.price_basis, "ssem": PriceBasis("trf_ssem")},
    daycase_overrides={},
)

RULE_SETS = {rules.name: rules for rules in (AS_WRITTEN, CORRECTED)}
