"""Schemas of the cleaned tables, as written by the preparation run."""

from __future__ import annotations

CLEANED = {
    "clean_port_registry": (
        "portid string, portname string, fullname string, country string, iso3 string, continent string, industry_top1 "
        "string, industry_top2 string, industry_top3 string, lat double, lon double, share_country_maritime_import "
        "double, share_country_maritime_export double, vessel_count_total int, vessel_count_container int, "
        "vessel_count_dry_bulk int, vessel_count_general_cargo int, vessel_count_roro int, vessel_count_tanker int"
    ),
    "clean_chokepoint_registry": (
        "port_id string, port_name string, fullname string, industry_top1 string, industry_top2 string, industry_top3 "
        "string, lat double, lon double, vessel_count_total int"
    ),
    "clean_gazetteer": (
        "country_code string, location_code string, port_name string, port_name_clean string, region_code string, "
        "port_status string, port_function_code string, date_updated string, raw_coordinates string, lat double, lon "
        "double"
    ),
    "clean_daily_activity": (
        "port_id string, port_name string, country string, iso_code string, date date, year int, month int, day int, "
        "vessel_calls_container int, vessel_calls_dry_bulk int, vessel_calls_general_cargo int, vessel_calls_roro int, "
        "vessel_calls_tanker int, vessel_calls_cargo int, vessel_calls_total int, import_volume_total_tonnes double, "
        "export_volume_total_tonnes double, total_trade_volume_tonnes double, import_export_ratio double, "
        "avg_cargo_per_call_tonnes double"
    ),
    "clean_daily_transits": (
        "port_id string, port_name string, date date, year int, month int, day int, vessel_calls_container int, "
        "vessel_calls_dry_bulk int, vessel_calls_general_cargo int, vessel_calls_roro int, vessel_calls_tanker int, "
        "vessel_calls_cargo int, vessel_calls_total int, capacity_container double, capacity_dry_bulk double, "
        "capacity_general_cargo double, capacity_roro double, capacity_tanker double, capacity_cargo double, "
        "capacity_total double, avg_capacity_per_call double"
    ),
    "clean_disruptions": (
        "event_id bigint, event_type string, event_name string, object_id bigint, severity_text string, alertlevel "
        "string, country string, affectedports string, affectedpopulation string, pageid string, from_date date, "
        "to_date date, edit_date date, latitude double, longitude double"
    ),
    "clean_event_links": (
        "port_id string, port_name string, event_id bigint, event_name string, object_id bigint, country string, "
        "from_date date, to_date date, lat double, lon double, distance_km double"
    ),
    "clean_port_index": (
        "port string, port_name string, period_code string, quarter_date date, year int, quarter int, plsci_index "
        "double"
    ),
    "clean_country_index": (
        "economy string, country_name string, period_code string, quarter_date date, year int, quarter int, lsci_index "
        "double"
    ),
    "clean_bilateral_index": (
        "from_country string, to_country string, connectivity_index double, period string, year int, quarter int"
    ),
    "clean_wide_indicator": (
        "country_name string, country_code string, indicator_name string, indicator_code string, year int, "
        "container_traffic bigint"
    ),
    "clean_incidents": (
        "date date, time string, longitude double, latitude double, attack_type string, location_desc string, "
        "nearest_country_code string, eez_country_code string, shore_distance_km double, nearest_shore_lon double, "
        "nearest_shore_lat double, vessel_status string, data_source string"
    ),
    "clean_country_metadata": (
        "country_code string, country_name string, region string, income_group string, special_notes string"
    ),
    "clean_cargo_volumes": (
        "economy string, cargo_type string, year int, cargo_volume_tonnes double"
    ),
    "clean_freight_rates": (
        "destination string, year int, freight_rate_usd_per_kg double, freight_rate_usd_per_tonne double, "
        "data_quality_note string"
    ),
    "clean_throughput": (
        "country string, year int, teu_20ft_equivalent bigint"
    ),
}
