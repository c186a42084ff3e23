"""Tests for known payment totals, using episodes and prices derived from sample order tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_episode, make_sheet_row, write_staging_tables
from wardledger.plans.payments import run_payment_job
from wardledger.rules import AS_WRITTEN, CORRECTED

ADMISSION_METHODS = np.array(
    "11 12 13 11 12 21 22 23 24 25 28 2A 2B 2C 2D 31 81".split()
)
LINE_ITEM_SORT_COLUMNS = [
    "l_linenumber",
    "l_partkey",
    "l_suppkey",
    "l_shipdate",
    "l_quantity",
]


def line_items_to_episodes(line_items):
    """Convert each line item to an episode, treating each order as one stay."""
    stay_id = line_items.l_orderkey
    episode_order = line_items.groupby(stay_id).cumcount() + 1
    stay_hrg = stay_id % 53
    order_offset_days = (
        pd.to_datetime(line_items.o_orderdate) - pd.Timestamp("1995-01-01")
    ).dt.days
    admission_date = pd.Timestamp("2017-01-01") + pd.to_timedelta(
        order_offset_days % 900, "D"
    )
    days = np.select(
        [stay_id % 3 == 0, stay_id % 3 == 1],
        [0, episode_order == 1],
        line_items.l_quantity // 1 % 10,
    )
    cumulative_days = pd.Series(days, line_items.index).groupby(stay_id).cumsum()
    conditions = [
        (episode_order > 1) & (line_items.l_linestatus == "F"),
        stay_hrg % 4 == 0,
        stay_id % 7 == 0,
        stay_id % 7 < 3,
    ]
    episode_hrg = stay_hrg.mask(
        (stay_id % 101 == 0) & (episode_order == 2), (stay_hrg + 4) % 52
    )
    columns = {
        "hesid": line_items.o_custkey,
        "spell": stay_id,
        "epiorder": episode_order,
        "admidate": admission_date,
        "epiend": admission_date + pd.to_timedelta(cumulative_days, "D"),
        "admimeth": np.where(
            (episode_order > 1) & (line_items.l_returnflag == "R"),
            "81",
            ADMISSION_METHODS[stay_id % 17],
        ),
        "admiage": line_items.o_custkey % 60 + (episode_order > 3),
        "classpat": np.select(conditions, [1, 2, None, 2], 1),
        "hrgcode": episode_hrg.map("HR{:02d}Z".format),
    }
    return [make_episode(**row) for row in pd.DataFrame(columns).to_dict("records")]


def make_part_price_row(part_key, size, year_offset):
    base_price = 500 + 40 * size + 25 * year_offset
    cells = {
        "outpatient": base_price // 5 if part_key % 4 else "-",
        "combined": base_price,
        "nonelective": 2 * base_price,
        "elective_trim": 5 + part_key % 10,
        "nonelective_trim": 8 + part_key % 13,
        "per_day": 200 + part_key + 10 * year_offset,
        "ssem_price": 60 * base_price // 100,
    }
    if part_key % 3 == 0:
        cells |= {
            "combined": "-",
            "daycase": base_price - 100,
            "elective": base_price + 200,
        }
    if part_key % 2:
        cells |= {"ssem_flag": "No", "ssem_pct": "-", "ssem_price": "-"}
    return make_sheet_row(
        f"HR{part_key:02d}Z", **{name: str(cell) for name, cell in cells.items()}
    )


@pytest.fixture(scope="module")
def source(data_dir, tmp_path_factory):
    line_items, orders, parts = (
        pd.read_parquet(data_dir / f"sf0.001/{table}.parquet")
        for table in ("lineitem", "orders", "part")
    )
    line_items = line_items.merge(orders, left_on="l_orderkey", right_on="o_orderkey")
    sizes = parts[parts.p_partkey < 50].set_index("p_partkey").p_size
    return write_staging_tables(
        tmp_path_factory.mktemp("from_orders"),
        staged_episodes=line_items_to_episodes(
            line_items.sort_values(LINE_ITEM_SORT_COLUMNS)
        ),
        price_sheet_1718=[
            make_part_price_row(part_key, size, 0) for part_key, size in sizes.items()
        ],
        price_sheet_1819=[
            make_part_price_row(part_key, size, 1) for part_key, size in sizes.items()
        ],
    )


@pytest.mark.parametrize(
    ("rules", "total"), [(AS_WRITTEN, 3_201_218), (CORRECTED, 3_154_450)]
)
def test_payment_total_and_category_counts(spark, source, rules, total):
    payments = run_payment_job(
        spark, source, rules=rules, on_invalid="raise"
    ).table.read()
    assert payments.agg(F.sum("final_payment")).first()[0] == total
    assert dict(payments.groupBy("category").count().collect()) == {
        "ssem": 88,
        "non-elective": 604,
        "daycase": 59,
        "outpatient": 60,
        "ord-elective": 226,
        "other": 136,
    }
