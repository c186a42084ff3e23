"""Build an effective-dated tariff history from the text cells of price sheets.

The source cell for each tariff value is selected first, still as a string. Only those cells are
then parsed, so an invalid value in an unused cell does not reject its row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from wardledger.functions.calendar import tariff_year_start
from wardledger.functions.parsing import normalise_code_sql, quoted
from wardledger.operators.conform import accepted, conform, validate_rows
from wardledger.rules import AS_WRITTEN, PricingRules
from wardledger.schemas import SHEET_HEADERS, TARIFF_COLUMNS, TARIFF_FIELDS

DaycaseOverrides = Mapping[int, Decimal]

# Maps sheet column names to tariff column names.
_TARIFF_NAMES = {
    "hrg": "hrgcode",
    "outpatient": "trf_outp",
    "daycase": "trf_dayc",
    "elective": "trf_oelec",
    "nonelective": "trf_nelec",
    "elective_trim": "trim_oelec",
    "nonelective_trim": "trim_nelec",
    "per_day": "trim_pay",
    "ssem_flag": "ssem_valid",
    "ssem_pct": "ssem_pc",
    "ssem_price": "trf_ssem",
}


def with_validity_period(
    sheet: DataFrame, valid_from: Column | date, valid_to: Column | date
) -> DataFrame:
    """Add the validity period, from ``dt_effect`` (inclusive) to ``dt_expire`` (exclusive)."""
    bounds = {"dt_effect": valid_from, "dt_expire": valid_to}
    return sheet.withColumns(
        {name: lit(bound).cast("timestamp_ntz") for name, bound in bounds.items()}
    )


def with_tariff_year_validity(sheet: DataFrame, year: Column) -> DataFrame:
    """Add a validity period covering one full tariff year."""
    return with_validity_period(
        sheet, tariff_year_start(year), tariff_year_start(year + 1)
    )


def union_sheets(sheets: Mapping[int, DataFrame]) -> DataFrame:
    """Union sheets keyed by tariff year, adding their validity periods. Duplicates are kept."""
    dated_sheets = [
        with_tariff_year_validity(sheet, lit(year)) for year, sheet in sheets.items()
    ]
    return reduce(DataFrame.unionByName, dated_sheets)


def null_sentinel(
    rows: DataFrame, columns: Sequence[str], token: str = "-"
) -> DataFrame:
    """Replace the "no price" sentinel ``token`` with null, ignoring trailing spaces."""
    return rows.withColumns(
        {
            name: expr(f"if(rtrim({name}) = {quoted(token)}, NULL, {name})")
            for name in columns
        }
    )


def resolve_elective_prices(
    sheet: DataFrame, daycase_overrides: DaycaseOverrides | None = None
) -> DataFrame:
    """Set the day-case and elective prices to the combined price, unless it is a dash.

    Only a dash falls back to the separate prices: a null combined price makes both null. An
    override replaces the separate day-case price for its tariff year, and requires ``dt_effect``.
    """
    daycase_sql = "daycase"
    for year, price in (daycase_overrides or {}).items():
        daycase_sql = f"if(year(dt_effect) = {year}, '{price:f}', {daycase_sql})"
    return sheet.withColumns(
        {
            "daycase": expr(f"if(rtrim(combined) = '-', {daycase_sql}, combined)"),
            "elective": expr("if(rtrim(combined) = '-', elective, combined)"),
        }
    ).drop("combined")


def mask_short_stay_rates(sheet: DataFrame) -> DataFrame:
    """Set the short-stay percentage and price to null only where the flag normalises to ``NO``."""
    is_ineligible = f"{normalise_code_sql('ssem_flag')} = 'NO'"
    return sheet.withColumns(
        {
            name: expr(f"if({is_ineligible}, NULL, {name})")
            for name in ("ssem_pct", "ssem_price")
        }
    )


def _prepare_tariff_columns(
    sheet: DataFrame, daycase_overrides: DaycaseOverrides | None
) -> DataFrame:
    return (
        sheet.transform(null_sentinel, ["outpatient"])
        .transform(resolve_elective_prices, daycase_overrides)
        .transform(mask_short_stay_rates)
        .withColumnsRenamed(_TARIFF_NAMES)
    )


def normalise_tariff_sheet(
    sheet: DataFrame, daycase_overrides: DaycaseOverrides | None = None
) -> DataFrame:
    """Parse an effective-dated sheet into typed tariff rows, dropping invalid rows."""
    return accepted(
        conform(_prepare_tariff_columns(sheet, daycase_overrides), TARIFF_FIELDS)
    )


def validate_tariff_sheet(
    sheet: DataFrame, daycase_overrides: DaycaseOverrides | None = None
) -> DataFrame:
    """Add validation results to an effective-dated sheet, keeping the original cells in ``raw``."""
    raw_cells = struct(*SHEET_HEADERS)
    prepared = _prepare_tariff_columns(
        sheet.withColumn("_cells", raw_cells), daycase_overrides
    )
    return (
        validate_rows(prepared, TARIFF_FIELDS)
        .withColumn("raw", col("_cells"))
        .drop("_cells")
    )


def build_tariff_history(
    sheets: Mapping[int, DataFrame], rules: PricingRules = AS_WRITTEN
) -> DataFrame:
    """The tariff history of raw sheets, given by tariff year. A code listed twice stays twice."""
    history = normalise_tariff_sheet(union_sheets(sheets), rules.daycase_overrides)
    return history.select(*TARIFF_COLUMNS)
