"""Parse price sheets exported from a spreadsheet, with columns in any order.

The input has one row per sheet row: ``sheet_year``, ``row_no`` and ``cells``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardledger.functions.parsing import normalise_header, normalise_header_sql, quoted
from wardledger.operators.skew import lookup_join
from wardledger.operators.tariffs import with_tariff_year_validity
from wardledger.schemas import SHEET_HEADERS

# Tariff years that fall entirely within the supported range of episode timestamps.
_IS_VALID_YEAR = "sheet_year BETWEEN 1753 AND 9998"


def detect_sheet_layouts(uploads: DataFrame) -> DataFrame:
    """Return each sheet's column positions (``<column>_at``), ``missing_headers`` and ``refusal``.

    The leftmost matching header is used. Without a header row, all headers are reported missing.
    """
    first_row = "max(cells) FILTER (WHERE row_no = 1)"
    header_rows = uploads.groupBy("sheet_year").agg(
        expr(f"transform({first_row}, h -> {normalise_header_sql('h')})").alias(
            "headers"
        )
    )
    positions = [
        f"int(coalesce(array_position(headers, {quoted(normalise_header(header))}), 0)) AS {name}_at"
        for name, header in SHEET_HEADERS.items()
    ]
    missing = [
        f"if({name}_at = 0, {quoted(header)}, NULL)"
        for name, header in SHEET_HEADERS.items()
    ]
    rejection_reason = (
        f"CASE WHEN NOT {_IS_VALID_YEAR} THEN 'year_out_of_range'"
        " WHEN size(missing_headers) > 0 THEN 'missing_headers' END"
    )
    return (
        header_rows.selectExpr("sheet_year", *positions)
        .withColumn(
            "missing_headers", expr(f"array_compact(array({', '.join(missing)}))")
        )
        .withColumn("refusal", expr(rejection_reason))
    )


def parse_uploaded_sheets(uploads: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the data rows of accepted sheets into named columns, and add their validity period."""
    joined = lookup_join(
        uploads.filter("row_no != 1"), layouts.filter("refusal IS NULL"), ["sheet_year"]
    )
    columns = [f"get(cells, {name}_at - 1) AS {name}" for name in SHEET_HEADERS]
    return with_tariff_year_validity(
        joined.selectExpr("sheet_year", "row_no", *columns), col("sheet_year")
    )
