"""Source standardisation jobs.

Each job takes the raw DataFrame of one source and returns its typed,
renamed and defaulted form in a single projection (plus a filter where
rows are rejected), so Catalyst prunes unused columns at the scan and the
whole job runs in one code-generated stage with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.functions.numeric import round_half_even

from harborcast.functions import (
    clock_24h,
    coerce_numeric,
    decode_coordinates,
    parse_date_text,
    quarter_period,
)
from harborcast.sources.tables import period_file_scan

UNKNOWN = "Unknown"
FIRST_YEAR, LAST_YEAR = 2015, 2024
VESSEL_KINDS = ("container", "dry_bulk", "general_cargo", "roro", "tanker", "cargo")


def _fill(c: str, value: str = UNKNOWN):
    return F.coalesce(F.col(c), F.lit(value)).alias(c)


def _note_column(name: str) -> bool:
    return name.endswith("footnote") or name.endswith("missingvalue")


def clean_port_registry(raw: DataFrame) -> DataFrame:
    """Typed port registry: industries default to 'Unknown', shares to 3 decimals, counts to int.

    Registry extract columns ``locode``, ``objectid`` and ``pageid`` are
    dropped; every other column keeps its name and position.  Repeated rows
    stay.
    """
    out = []
    for c in raw.columns:
        if c in ("locode", "objectid", "pageid", "countrynoaccents", "x", "y"):
            continue
        if c.startswith("industry_top"):
            out.append(_fill(c))
        elif c.startswith("share_country"):
            out.append(coerce_numeric(c, digits=3, fill=0.0).alias(c))
        elif c.startswith("vessel_count"):
            out.append(coerce_numeric(c, fill=0.0, to="int").alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def clean_chokepoint_registry(raw: DataFrame) -> DataFrame:
    """Chokepoint registry with ``port_id``/``port_name`` names and country-level columns dropped."""
    drop = {"country", "iso3", "continent", "objectid", "pageid", "locode", "countrynoaccents", "x", "y"}
    out = []
    for c in raw.columns:
        if c in drop or c.startswith("share_country"):
            continue
        if c == "portid":
            out.append(F.col(c).alias("port_id"))
        elif c == "portname":
            out.append(F.col(c).alias("port_name"))
        elif c.startswith("industry_top"):
            out.append(_fill(c))
        elif c.startswith("vessel_count"):
            out.append(coerce_numeric(c, fill=0.0, to="int").alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def clean_gazetteer(raw: DataFrame) -> DataFrame:
    """Trade-location gazetteer with decoded coordinates.

    Rows lacking a location code or a name are dropped, as are rows whose
    coordinates do not start with ``DDMM[NS] DDDMM[EW]``.
    """
    coords = decode_coordinates(F.col("coordinates"))
    df = raw.where(F.col("location").isNotNull() & F.col("name").isNotNull()).select(
        F.coalesce(F.col("country"), F.lit(UNKNOWN)).alias("country_code"),
        F.col("location").alias("location_code"),
        F.col("name").alias("port_name"),
        F.col("namewodiacritics").alias("port_name_clean"),
        F.coalesce(F.col("subdivision"), F.lit(UNKNOWN)).alias("region_code"),
        F.coalesce(F.col("status"), F.lit(UNKNOWN)).alias("port_status"),
        F.col("function").alias("port_function_code"),
        F.coalesce(F.col("date"), F.lit(UNKNOWN)).alias("date_updated"),
        F.coalesce(F.col("coordinates"), F.lit(UNKNOWN)).alias("raw_coordinates"),
        coords["lat"].alias("lat"),
        coords["lon"].alias("lon"),
    )
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def clean_disruptions(raw: DataFrame, keep_edit_time: bool = False) -> DataFrame:
    """Disruption events with typed dates and text defaults; every row kept.

    ``keep_edit_time`` adds the full edit timestamp as ``edit_time`` (for
    keeping the latest version of each event).
    """
    extra = [F.col("editdate").cast("timestamp_ntz").alias("edit_time")] if keep_edit_time else []
    return raw.select(
        F.col("eventid").cast("bigint").alias("event_id"),
        F.col("eventtype").alias("event_type"),
        F.col("eventname").alias("event_name"),
        F.col("objectid").cast("bigint").alias("object_id"),
        F.coalesce(F.col("severitytext"), F.lit(UNKNOWN)).alias("severity_text"),
        F.col("alertlevel"),
        _fill("country"),
        _fill("affectedports"),
        F.coalesce(F.col("affectedpopulation").cast("string"), F.lit(UNKNOWN)).alias("affectedpopulation"),
        _fill("pageid"),
        parse_date_text("fromdate").alias("from_date"),
        parse_date_text("todate").alias("to_date"),
        F.to_date(F.col("editdate")).alias("edit_date"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("long").cast("double").alias("longitude"),
        *extra,
    )


def clean_event_links(raw: DataFrame) -> DataFrame:
    """Event-to-port links: typed dates, default country, rounded coordinates and distance."""
    return raw.select(
        F.col("portid").alias("port_id"),
        F.col("portname").alias("port_name"),
        F.col("eventid").cast("bigint").alias("event_id"),
        F.col("eventname").alias("event_name"),
        F.col("objectid").cast("bigint").alias("object_id"),
        _fill("country"),
        parse_date_text("fromdate").alias("from_date"),
        parse_date_text("todate").alias("to_date"),
        coerce_numeric("lat", digits=6).alias("lat"),
        coerce_numeric("long", digits=6).alias("lon"),
        coerce_numeric("distance_km", digits=3).alias("distance_km"),
    )


def _clean_quarterly(raw: DataFrame, code_col: str, label_col: str, name_col: str, value_name: str) -> DataFrame:
    period = quarter_period("quarter_label")
    value_col = next(c for c in raw.columns if c.endswith("_value"))
    df = raw.select(
        F.col(code_col),
        F.col(label_col).alias(name_col),
        F.col("quarter").alias("period_code"),
        period["quarter_date"].alias("quarter_date"),
        period["year"].alias("year"),
        period["quarter"].alias("quarter"),
        coerce_numeric(value_col, digits=3).alias(value_name),
    )
    return df.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


def clean_port_index(raw: DataFrame) -> DataFrame:
    """Quarterly port connectivity index within 2015-2024, 3 decimals."""
    return _clean_quarterly(raw, "port", "port_label", "port_name", "plsci_index")


def clean_country_index(raw: DataFrame) -> DataFrame:
    """Quarterly country connectivity index within 2015-2024, 3 decimals; repeated rows stay."""
    return _clean_quarterly(raw, "economy", "economy_label", "country_name", "lsci_index")


def clean_bilateral_index(raw: DataFrame) -> DataFrame:
    """Directed country-pair connectivity per quarter, period taken from the file name."""
    tagged = period_file_scan(raw, "source_file")
    return tagged.where(F.col("year").between(FIRST_YEAR, LAST_YEAR)).select(
        F.col("economy_label").alias("from_country"),
        F.col("partner_label").alias("to_country"),
        coerce_numeric("index_value", digits=3).alias("connectivity_index"),
        F.col("period"),
        F.col("year"),
        F.col("quarter"),
    )


def clean_wide_indicator(raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Year-per-column indicator to long form (one row per row and year), whole units.

    Only the year columns inside the window are selected, so the others are
    never read from storage.
    """
    years = {}
    for c in raw.columns:
        m = re.fullmatch(r"y?(\d{4})", c)
        if m and first_year <= int(m.group(1)) <= last_year:
            years[c] = int(m.group(1))
    ids = ["country_name", "country_code", "indicator_name", "indicator_code"]
    pairs = F.array(*[F.struct(F.lit(y).alias("year"), F.col(c).cast("double").alias("v")) for c, y in sorted(years.items(), key=lambda kv: kv[1])])
    return raw.select(*ids, F.inline(pairs)).select(
        *ids,
        F.col("year").cast("int").alias("year"),
        coerce_numeric("v", fill=0.0, to="bigint").alias("container_traffic"),
    )


def clean_incidents(raw: DataFrame) -> DataFrame:
    """Piracy incidents: typed date, 24-hour clock, renamed shore columns, text defaults."""
    return raw.select(
        parse_date_text("date").alias("date"),
        clock_24h("time").alias("time"),
        F.col("longitude").cast("double"),
        F.col("latitude").cast("double"),
        _fill("attack_type"),
        F.coalesce(F.col("location_description"), F.lit(UNKNOWN)).alias("location_desc"),
        F.coalesce(F.col("nearest_country"), F.lit(UNKNOWN)).alias("nearest_country_code"),
        F.coalesce(F.col("eez_country"), F.lit(UNKNOWN)).alias("eez_country_code"),
        F.col("shore_distance").cast("double").alias("shore_distance_km"),
        F.col("shore_longitude").cast("double").alias("nearest_shore_lon"),
        F.col("shore_latitude").cast("double").alias("nearest_shore_lat"),
        _fill("vessel_status"),
        _fill("data_source"),
    )


def clean_daily_activity(raw: DataFrame) -> DataFrame:
    """Daily port calls and volumes with total trade, import/export ratio and cargo per call.

    Works unchanged on a streaming DataFrame (it is a pure projection).
    """
    calls = [coerce_numeric(f"portcalls_{k}", fill=0.0, to="int").alias(f"vessel_calls_{k}") for k in VESSEL_KINDS]
    imp = coerce_numeric("import", digits=None, fill=None)
    exp = coerce_numeric("export", digits=None, fill=None)
    total_calls = coerce_numeric("portcalls", fill=0.0, to="int")
    total = round_half_even(imp + exp, 2)
    return raw.select(
        F.col("portid").alias("port_id"),
        F.col("portname").alias("port_name"),
        F.col("country"),
        F.col("iso3").alias("iso_code"),
        parse_date_text("date").alias("date"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
        *calls,
        total_calls.alias("vessel_calls_total"),
        imp.alias("import_volume_total_tonnes"),
        exp.alias("export_volume_total_tonnes"),
        total.alias("total_trade_volume_tonnes"),
        round_half_even((imp + 1.0) / (exp + 1.0), 2).alias("import_export_ratio"),
        round_half_even((total + 1.0) / (total_calls + 1.0), 2).alias("avg_cargo_per_call_tonnes"),
    )


def clean_daily_transits(raw: DataFrame) -> DataFrame:
    """Daily chokepoint transits: integer calls, capacities to 3 decimals, capacity per call.

    A missing total capacity column is the sum of the per-kind capacities.
    """
    calls = [coerce_numeric(f"n_{k}", fill=0.0, to="int").alias(f"vessel_calls_{k}") for k in VESSEL_KINDS]
    caps = [coerce_numeric(f"capacity_{k}", digits=3).alias(f"capacity_{k}") for k in VESSEL_KINDS]
    if "capacity" in raw.columns:
        cap_total = coerce_numeric("capacity", digits=3)
    else:
        cap_total = sum((coerce_numeric(f"capacity_{k}", digits=3) for k in VESSEL_KINDS), F.lit(0.0))
    if "n_total" in raw.columns:
        calls_total = coerce_numeric("n_total", fill=0.0, to="int")
    else:
        calls_total = sum((coerce_numeric(f"n_{k}", fill=0.0, to="int") for k in VESSEL_KINDS), F.lit(0))
    return raw.select(
        F.col("portid").alias("port_id"),
        F.col("portname").alias("port_name"),
        F.try_to_date(F.substring(F.col("date"), 1, 10), "yyyy/MM/dd").alias("date"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("day").cast("int"),
        *calls,
        calls_total.alias("vessel_calls_total"),
        *caps,
        cap_total.alias("capacity_total"),
        round_half_even(cap_total / (calls_total + 1.0), 3).alias("avg_capacity_per_call"),
    )


# Cleaners for the secondary country-level sources.


def clean_country_metadata(raw: DataFrame) -> DataFrame:
    """Country metadata: code and name renamed; region, income group and notes defaulted.

    Names are trimmed; rows without a region are groups of countries.
    """
    return raw.select(
        "country_code",
        F.trim("tablename").alias("country_name"),
        F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region"),
        F.coalesce(F.col("incomegroup"), F.lit(UNKNOWN)).alias("income_group"),
        F.coalesce(F.col("specialnotes"), F.lit("")).alias("special_notes"),
    )


def clean_cargo_volumes(raw: DataFrame) -> DataFrame:
    """Seaborne cargo: thousand tonnes rounded to whole numbers, then scaled to tonnes; 2015-2024."""
    value = next(c for c in raw.columns if c.endswith("_value"))
    return raw.select(
        F.col("economy_label").alias("economy"),
        F.col("cargotype_label").alias("cargo_type"),
        F.col("year").cast("int").alias("year"),
        (coerce_numeric(value, digits=0) * 1000.0).alias("cargo_volume_tonnes"),
    ).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


def clean_freight_rates(raw: DataFrame) -> DataFrame:
    """Freight rates: per-kg to 3 decimals, per-tonne to 2, footnote kept as a quality note; repeated rows go."""
    per_kg = coerce_numeric("perunit_freight_rate_uskg_value", digits=None)
    return raw.select(
        F.col("destination_label").alias("destination"),
        F.col("year").cast("int").alias("year"),
        round_half_even(per_kg, 3).alias("freight_rate_usd_per_kg"),
        round_half_even(per_kg * 1000.0, 2).alias("freight_rate_usd_per_tonne"),
        F.col("perunit_freight_rate_uskg_footnote").alias("data_quality_note"),
    ).distinct()


def clean_throughput(raw: DataFrame) -> DataFrame:
    """Yearly container throughput per economy in whole TEU, 2015-2024."""
    value = next(c for c in raw.columns if c.endswith("_value"))
    return raw.select(
        F.col("economy_label").alias("country"),
        F.col("year").cast("int").alias("year"),
        coerce_numeric(value, fill=0.0, to="bigint").alias("teu_20ft_equivalent"),
    ).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


# Job name -> (raw source table, cleaning function), in run order.
CLEANING_JOBS = {
    "clean_port_registry": ("port_registry", clean_port_registry),
    "clean_chokepoint_registry": ("chokepoint_registry", clean_chokepoint_registry),
    "clean_gazetteer": ("locode_gazetteer", clean_gazetteer),
    "clean_daily_activity": ("port_calls_daily", clean_daily_activity),
    "clean_daily_transits": ("chokepoint_transits_daily", clean_daily_transits),
    "clean_disruptions": ("disruption_events", clean_disruptions),
    "clean_event_links": ("event_port_links", clean_event_links),
    "clean_port_index": ("port_connectivity_quarterly", clean_port_index),
    "clean_country_index": ("country_connectivity_quarterly", clean_country_index),
    "clean_bilateral_index": ("bilateral_connectivity", clean_bilateral_index),
    "clean_wide_indicator": ("country_indicator_wide", clean_wide_indicator),
    "clean_incidents": ("piracy_incidents", clean_incidents),
    "clean_country_metadata": ("country_metadata", clean_country_metadata),
    "clean_cargo_volumes": ("seaborne_cargo", clean_cargo_volumes),
    "clean_freight_rates": ("freight_rates", clean_freight_rates),
    "clean_throughput": ("container_throughput", clean_throughput),
}
