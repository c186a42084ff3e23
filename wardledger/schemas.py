"""Schemas for the tables that the jobs read and write."""

from __future__ import annotations

from typing import NamedTuple

from wardledger.functions.parsing import (
    ID,
    MONEY,
    PERCENT,
    SMALLINT,
    TIME,
    TINYINT,
    Code,
    DeclaredType,
    Text,
)


class Field(NamedTuple):
    """A column's name, the declared type used to parse it, and whether a value is required."""

    name: str
    declared: DeclaredType
    required: bool = False


# Episode schema, in source column order.
EPISODE_FIELDS = (
    Field("spell", ID, required=True),
    Field("epiorder", SMALLINT, required=True),
    Field("epistart", TIME, required=True),
    Field("epiend", TIME, required=True),
    Field("epitype", TINYINT, required=True),
    Field("sex", TINYINT, required=True),
    Field("bedyear", SMALLINT, required=True),
    Field("epidur", SMALLINT),
    Field("epistat", TINYINT, required=True),
    Field("spellbgin", TINYINT),
    Field("activage", SMALLINT, required=True),
    Field("admiage", SMALLINT, required=True),
    Field("admincat", TINYINT, required=True),
    Field("admincatst", TINYINT),
    Field("category", TINYINT),
    Field("dob", TIME, required=True),
    Field("endage", SMALLINT),
    Field("ethnos", Text(2), required=True),
    Field("hesid", ID, required=True),
    Field("leglcat", TINYINT, required=True),
    Field("lopatid", ID, required=True),
    Field("natno", ID, required=True),
    Field("natno_check", Text(1), required=True),
    Field("startage", SMALLINT),
    Field("admidate", TIME, required=True),
    Field("admimeth", Code(2), required=True),
    Field("admisorc", SMALLINT, required=True),
    Field("elecdate", TIME, required=True),
    Field("elecdur", SMALLINT),
    Field("elecdur_calc", SMALLINT),
    Field("classpat", TINYINT),
    Field("diag_01", Text(6)),
    Field("numepisodesinspell", SMALLINT, required=True),
    Field("hrgcode", Code(6), required=True),
)
EPISODE_COLUMNS = tuple(field.name for field in EPISODE_FIELDS)

# Stay numbers are reused across patients, so `spell` alone is not a unique key.
STAY_KEY = ("hesid", "spell")
EPISODE_KEY = (*STAY_KEY, "epiorder")
SPELL_KEY = (*STAY_KEY, "hrgcode")

# Episode columns needed to calculate a payment.
PRICING_COLUMNS = (
    *EPISODE_KEY,
    "hrgcode",
    "admiage",
    "admidate",
    "epiend",
    "admimeth",
    "classpat",
)
SPELL_COLUMNS = (
    "spell",
    "hesid",
    "hrgcode",
    "admiage",
    "spelstart",
    "spelend",
    "speldur",
    "admimeth",
    "classpat",
)
PAYMENT_COLUMNS = ("rid", "spell", "hesid", "final_payment")
YEARLY_PAYMENT_COLUMNS = (
    "spell",
    "hesid",
    "hrgcode",
    "tariff_year",
    "category",
    "final_payment",
)
LIVE_PAYMENT_COLUMNS = (
    "spell",
    "hesid",
    "hrgcode",
    "spelend",
    "category",
    "final_payment",
)

# Metadata columns that precede the episode columns in a feed message.
MESSAGE_COLUMNS = ("msg_id", "sent_at", "msg_kind")

# Source types of the non-string columns in staged episodes and feed messages.
STORED_TYPES = {
    "msg_id": "bigint",
    "sent_at": "timestamp_ntz",
    **{field.name: "bigint" for field in EPISODE_FIELDS if field.declared == ID},
}

# Maps each price sheet column's short name to its header in the published spreadsheet.
SHEET_HEADERS = {
    "hrg": "HRG code",
    "outpatient": "Outpatient procedure tariff (£)",
    "combined": "Combined day case ordinary elective spell tariff (£)",
    "daycase": "Day case spell tariff (£)",
    "elective": "Ordinary elective spell tariff (£)",
    "nonelective": "Non-elective spell tariff (£)",
    "elective_trim": "Ordinary elective long stay trim point (days)",
    "nonelective_trim": "Non-elective long stay trim point (days)",
    "per_day": "Per day long stay payment (for days exceeding trim point) (£)",
    "ssem_flag": "Reduced short stay emergency tariff applicable?",
    "ssem_pct": "% applied in calculation of reduced short stay emergency tariff",
    "ssem_price": "Reduced short stay emergency tariff (£)",
}

# Tariff schema, excluding the effective and expiry dates.
TARIFF_FIELDS = (
    Field("hrgcode", Code(6), required=True),
    Field("trf_outp", MONEY),
    Field("trf_dayc", MONEY),
    Field("trf_oelec", MONEY),
    Field("trf_nelec", MONEY),
    Field("trim_oelec", SMALLINT),
    Field("trim_nelec", SMALLINT),
    Field("trim_pay", MONEY),
    Field("ssem_valid", Code(3)),
    Field("ssem_pc", PERCENT),
    Field("trf_ssem", MONEY),
)
TARIFF_VALUES = tuple(field.name for field in TARIFF_FIELDS[1:])
TARIFF_COLUMNS = ("hrgcode", "dt_effect", "dt_expire", *TARIFF_VALUES)
