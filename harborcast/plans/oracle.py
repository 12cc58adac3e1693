"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Every statement is one SELECT over the raw tables registered as views
under their source names.  Shared pieces (date parsing, the cleaned
tables, the port master) are written once below and composed into each
job's statement; the tests compare the Spark job with it.
"""

from __future__ import annotations

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def key(x: str) -> str:
    return f"lower({strip(x)})"


def parse_date(x: str) -> str:
    s = strip(f"CAST({x} AS VARCHAR)")
    return f"""(CASE
      WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({s}, '^\\d{{4}}/\\d{{2}}/\\d{{2}}') THEN CAST(try_strptime(substr({s}, 1, 10), '%Y/%m/%d') AS DATE)
      WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$') THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({s}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE)
      WHEN regexp_matches({s}, '^\\d{{1,2}} ({MONTHS}) \\d{{4}}$') THEN CAST(try_strptime(lpad({s}, 11, '0'), '%d %b %Y') AS DATE)
    END)"""


def num(x: str, digits: int = 3, fill: str = "0.0") -> str:
    inner = f"TRY_CAST({x} AS DOUBLE)"
    inner = f"CASE WHEN isnan({inner}) THEN NULL ELSE {inner} END"
    if fill is not None:
        inner = f"COALESCE({inner}, {fill})"
    return f"round_even({inner}, {digits})"


def to_int(x: str) -> str:
    return f"CAST(round_even(COALESCE(TRY_CAST({x} AS DOUBLE), 0.0), 0) AS INTEGER)"


def quarter(label: str) -> tuple[str, str, str]:
    s = strip(label)
    year = f"""CAST(CASE WHEN regexp_matches({s}, '^Q[1-4] \\d{{4}}$') THEN regexp_extract({s}, '^Q[1-4] (\\d{{4}})$', 1)
        WHEN regexp_matches({s}, '^\\d{{4}} Q[1-4]$') THEN regexp_extract({s}, '^(\\d{{4}}) Q[1-4]$', 1)
        WHEN regexp_matches({s}, '^\\d{{4}}$') THEN {s} END AS INTEGER)"""
    q = f"""CAST(CASE WHEN regexp_matches({s}, '^Q[1-4] \\d{{4}}$') THEN regexp_extract({s}, '^Q([1-4])', 1)
        WHEN regexp_matches({s}, '^\\d{{4}} Q[1-4]$') THEN regexp_extract({s}, 'Q([1-4])$', 1)
        WHEN regexp_matches({s}, '^\\d{{4}}$') THEN '4' END AS INTEGER)"""
    qdate = f"last_day(make_date({year}, {q} * 3, 1))"
    return year, q, qdate


CLEAN_PORT_REGISTRY = f"""
SELECT portid, portname, fullname, country, iso3, continent,
  COALESCE(industry_top1, 'Unknown') AS industry_top1, COALESCE(industry_top2, 'Unknown') AS industry_top2,
  COALESCE(industry_top3, 'Unknown') AS industry_top3, lat, lon,
  {num('share_country_maritime_import')} AS share_country_maritime_import,
  {num('share_country_maritime_export')} AS share_country_maritime_export,
  {to_int('vessel_count_total')} AS vessel_count_total, {to_int('vessel_count_container')} AS vessel_count_container,
  {to_int('vessel_count_dry_bulk')} AS vessel_count_dry_bulk, {to_int('vessel_count_general_cargo')} AS vessel_count_general_cargo,
  {to_int('vessel_count_roro')} AS vessel_count_roro, {to_int('vessel_count_tanker')} AS vessel_count_tanker
FROM port_registry
"""

CLEAN_CHOKEPOINT_REGISTRY = f"""
SELECT portid AS port_id, portname AS port_name, fullname,
  COALESCE(industry_top1, 'Unknown') AS industry_top1, COALESCE(industry_top2, 'Unknown') AS industry_top2,
  COALESCE(industry_top3, 'Unknown') AS industry_top3, lat, lon, {to_int('vessel_count_total')} AS vessel_count_total
FROM chokepoint_registry
"""

_COORD = "'^(\\d{4})([NS]) (\\d{5})([EW])'"

CLEAN_GAZETTEER = f"""
SELECT * FROM (
  SELECT COALESCE(country, 'Unknown') AS country_code, location AS location_code, name AS port_name,
    namewodiacritics AS port_name_clean, COALESCE(subdivision, 'Unknown') AS region_code,
    COALESCE(status, 'Unknown') AS port_status, function AS port_function_code,
    COALESCE(date, 'Unknown') AS date_updated, COALESCE(coordinates, 'Unknown') AS raw_coordinates,
    CASE WHEN regexp_matches(coordinates, {_COORD}) THEN
      CAST(regexp_extract(coordinates, {_COORD}, 1) AS DOUBLE) / 100.0
      * CASE WHEN regexp_extract(coordinates, {_COORD}, 2) = 'S' THEN -1 ELSE 1 END END AS lat,
    CASE WHEN regexp_matches(coordinates, {_COORD}) THEN
      CAST(regexp_extract(coordinates, {_COORD}, 3) AS DOUBLE) / 100.0
      * CASE WHEN regexp_extract(coordinates, {_COORD}, 4) = 'W' THEN -1 ELSE 1 END END AS lon
  FROM locode_gazetteer WHERE location IS NOT NULL AND name IS NOT NULL
) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

CLEAN_DISRUPTIONS = f"""
SELECT CAST(eventid AS BIGINT) AS event_id, eventtype AS event_type, eventname AS event_name,
  CAST(objectid AS BIGINT) AS object_id, COALESCE(severitytext, 'Unknown') AS severity_text, alertlevel,
  COALESCE(country, 'Unknown') AS country, COALESCE(affectedports, 'Unknown') AS affectedports,
  COALESCE(CAST(affectedpopulation AS VARCHAR), 'Unknown') AS affectedpopulation, COALESCE(pageid, 'Unknown') AS pageid,
  {parse_date('fromdate')} AS from_date, {parse_date('todate')} AS to_date, CAST(editdate AS DATE) AS edit_date,
  CAST(lat AS DOUBLE) AS latitude, CAST(long AS DOUBLE) AS longitude
FROM disruption_events
"""

CLEAN_EVENT_LINKS = f"""
SELECT portid AS port_id, portname AS port_name, CAST(eventid AS BIGINT) AS event_id, eventname AS event_name,
  CAST(objectid AS BIGINT) AS object_id, COALESCE(country, 'Unknown') AS country,
  {parse_date('fromdate')} AS from_date, {parse_date('todate')} AS to_date,
  {num('lat', 6)} AS lat, {num('long', 6)} AS lon, {num('distance_km', 3)} AS distance_km
FROM event_port_links
"""

_PY, _PQ, _PD = quarter("quarter_label")

CLEAN_PORT_INDEX = f"""
SELECT * FROM (
  SELECT port, port_label AS port_name, quarter AS period_code, {_PD} AS quarter_date, {_PY} AS year, {_PQ} AS quarter,
    {num('index_average_q1_2023_100_value')} AS plsci_index
  FROM port_connectivity_quarterly
) WHERE year BETWEEN 2015 AND 2024
"""

CLEAN_COUNTRY_INDEX = f"""
SELECT * FROM (
  SELECT economy, economy_label AS country_name, quarter AS period_code, {_PD} AS quarter_date, {_PY} AS year,
    {_PQ} AS quarter, {num('index_average_q1_2023_100_value')} AS lsci_index
  FROM country_connectivity_quarterly
) WHERE year BETWEEN 2015 AND 2024
"""

CLEAN_BILATERAL_INDEX = f"""
WITH t AS (
  SELECT *, regexp_extract(source_file, '_([^_]*)\\.csv$', 1) AS tok FROM bilateral_connectivity
), k AS (
  SELECT *, CAST(substr(tok, 1, 4) AS INTEGER) AS year, CAST(substr(tok, 6, 1) AS INTEGER) AS quarter
  FROM t WHERE regexp_matches(tok, '^\\d{{4}}q[1-4]$')
)
SELECT economy_label AS from_country, partner_label AS to_country, {num('index_value')} AS connectivity_index,
  printf('%d Q%d', year, quarter) AS period, year, quarter
FROM k WHERE year BETWEEN 2015 AND 2024
"""

CLEAN_WIDE_INDICATOR = (
    "SELECT country_name, country_code, indicator_name, indicator_code, year, container_traffic FROM ("
    + " UNION ALL ".join(
        f"SELECT country_name, country_code, indicator_name, indicator_code, {y} AS year, "
        f"CAST(round_even(COALESCE(CAST(y{y} AS DOUBLE), 0.0), 0) AS BIGINT) AS container_traffic FROM country_indicator_wide"
        for y in range(2015, 2025)
    )
    + ")"
)

_CLOCK = "'^(\\d{1,2}):(\\d{2})([AaPp][Mm])$'"
_T = strip("time")

CLEAN_INCIDENTS = f"""
SELECT {parse_date('date')} AS date,
  CASE WHEN time IS NULL OR lower({_T}) IN ('nan', 'unknown') THEN NULL
       WHEN regexp_matches({_T}, {_CLOCK}) THEN printf('%02d:%s',
            CAST(regexp_extract({_T}, {_CLOCK}, 1) AS INTEGER) % 12
            + CASE WHEN lower(regexp_extract({_T}, {_CLOCK}, 3)) = 'pm' THEN 12 ELSE 0 END,
            regexp_extract({_T}, {_CLOCK}, 2))
       ELSE {_T} END AS time,
  CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude,
  COALESCE(attack_type, 'Unknown') AS attack_type, COALESCE(location_description, 'Unknown') AS location_desc,
  COALESCE(nearest_country, 'Unknown') AS nearest_country_code, COALESCE(eez_country, 'Unknown') AS eez_country_code,
  CAST(shore_distance AS DOUBLE) AS shore_distance_km, CAST(shore_longitude AS DOUBLE) AS nearest_shore_lon,
  CAST(shore_latitude AS DOUBLE) AS nearest_shore_lat, COALESCE(vessel_status, 'Unknown') AS vessel_status,
  COALESCE(data_source, 'Unknown') AS data_source
FROM piracy_incidents
"""

_KINDS = ("container", "dry_bulk", "general_cargo", "roro", "tanker", "cargo")

CLEAN_DAILY_ACTIVITY = f"""
WITH b AS (
  SELECT *, CASE WHEN isnan(CAST("import" AS DOUBLE)) THEN NULL ELSE CAST("import" AS DOUBLE) END AS imp,
    CASE WHEN isnan(CAST("export" AS DOUBLE)) THEN NULL ELSE CAST("export" AS DOUBLE) END AS exp,
    {to_int('portcalls')} AS calls_total FROM port_calls_daily
)
SELECT portid AS port_id, portname AS port_name, country, iso3 AS iso_code, {parse_date('date')} AS date,
  CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
  {", ".join(f"{to_int('portcalls_' + k)} AS vessel_calls_{k}" for k in _KINDS)},
  calls_total AS vessel_calls_total, imp AS import_volume_total_tonnes, exp AS export_volume_total_tonnes,
  round_even(imp + exp, 2) AS total_trade_volume_tonnes,
  round_even((imp + 1.0) / (exp + 1.0), 2) AS import_export_ratio,
  round_even((round_even(imp + exp, 2) + 1.0) / (calls_total + 1.0), 2) AS avg_cargo_per_call_tonnes
FROM b
"""

CLEAN_DAILY_TRANSITS = f"""
WITH b AS (SELECT *, {num('capacity')} AS cap_total, {to_int('n_total')} AS calls_total FROM chokepoint_transits_daily)
SELECT portid AS port_id, portname AS port_name, CAST(try_strptime(substr(date, 1, 10), '%Y/%m/%d') AS DATE) AS date,
  CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
  {", ".join(f"{to_int('n_' + k)} AS vessel_calls_{k}" for k in _KINDS)}, calls_total AS vessel_calls_total,
  {", ".join(f"{num('capacity_' + k)} AS capacity_{k}" for k in _KINDS)}, cap_total AS capacity_total,
  round_even(cap_total / (calls_total + 1.0), 3) AS avg_capacity_per_call
FROM b
"""


def _with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes.items()) + "\n"


_MASTER = f"""
SELECT join_key, b.port_name, b.port_id, b.country, b.iso3, b.lat, b.lon, b.vessel_count_total, b.vessel_count_container,
  b.industry_top1, b.industry_top2, b.industry_top3 FROM (
  SELECT {key('port_name')} AS join_key,
    min({{'priority': priority, 'port_id': port_id, 'port_name': port_name, 'country': country, 'iso3': iso3, 'lat': lat,
         'lon': lon, 'vessel_count_total': vessel_count_total, 'vessel_count_container': vessel_count_container,
         'industry_top1': industry_top1, 'industry_top2': industry_top2, 'industry_top3': industry_top3}}) AS b
  FROM (
    SELECT 1 AS priority, portid AS port_id, portname AS port_name, country, iso3, lat, lon, vessel_count_total,
      vessel_count_container, industry_top1, industry_top2, industry_top3 FROM cpr
    UNION ALL
    SELECT 2, location_code, port_name, NULL, country_code, lat, lon, NULL, NULL, NULL, NULL, NULL FROM cgz
    UNION ALL
    SELECT 3, port_id, port_name, NULL, NULL, lat, lon, vessel_count_total, NULL, industry_top1, industry_top2, industry_top3 FROM ccp
  ) WHERE port_name IS NOT NULL GROUP BY 1
)
"""

_MASTER_CTES = dict(cpr=CLEAN_PORT_REGISTRY, cgz=CLEAN_GAZETTEER, ccp=CLEAN_CHOKEPOINT_REGISTRY, master=_MASTER)
_IDS = "SELECT port_id, min(join_key) AS join_key FROM master WHERE port_id IS NOT NULL GROUP BY port_id"

PORT_MASTER = _with(**_MASTER_CTES) + "SELECT * FROM master"

_ACT = [
    "vessel_calls_container", "vessel_calls_dry_bulk", "vessel_calls_general_cargo", "vessel_calls_roro",
    "vessel_calls_tanker", "vessel_calls_cargo", "vessel_calls_total", "import_volume_total_tonnes",
    "export_volume_total_tonnes", "total_trade_volume_tonnes", "import_export_ratio", "avg_cargo_per_call_tonnes",
]


def _sum_mean(prefix: str, measures: list[str]) -> str:
    return ", ".join(
        f"COALESCE(sum(CAST({m} AS DOUBLE)), 0.0) AS {prefix}__{m}__sum, avg(CAST({m} AS DOUBLE)) AS {prefix}__{m}__mean"
        for m in measures
    )


ACTIVITY_YEARLY = _with(**_MASTER_CTES, ids=_IDS, d=CLEAN_DAILY_ACTIVITY) + f"""
SELECT ids.join_key, CAST(year(d.date) AS INTEGER) AS year, {_sum_mean('activity', _ACT)}
FROM d JOIN ids ON {strip('d.port_id')} = ids.port_id WHERE d.date IS NOT NULL GROUP BY 1, 2
"""

TRANSIT_YEARLY = _with(**_MASTER_CTES, ids=_IDS, d=CLEAN_DAILY_TRANSITS) + f"""
SELECT ids.join_key, CAST(year(d.date) AS INTEGER) AS year,
  {_sum_mean('chokepoints', ['capacity_total', 'avg_capacity_per_call', 'vessel_calls_total'])}
FROM d JOIN ids ON {strip('d.port_id')} = ids.port_id WHERE d.date IS NOT NULL GROUP BY 1, 2
"""

PORT_INDEX_YEARLY = _with(**_MASTER_CTES, p=CLEAN_PORT_INDEX) + f"""
SELECT m.join_key, p.year, avg(p.plsci_index) AS plsci__plsci_index
FROM p JOIN master m ON lower({strip("replace(split_part(p.port_name, ',', -1), '\"', '')")}) = m.join_key
GROUP BY 1, 2
"""

INCIDENTS_YEARLY = _with(**_MASTER_CTES, i=CLEAN_INCIDENTS) + f"""
SELECT m.join_key, CAST(year(i.date) AS INTEGER) AS year, count(*) AS piracy__n_incidents
FROM i JOIN master m ON {key('i.location_desc')} = m.join_key WHERE i.date IS NOT NULL GROUP BY 1, 2
"""

_EXPLODE = f"""
SELECT e.object_id, e.event_id, COALESCE(ids.join_key, m.join_key) AS join_key, e.from_date, e.to_date
FROM (SELECT *, {strip('unnest(regexp_split_to_array(affectedports, \'[;,]\'))')} AS tok FROM dis) e
LEFT JOIN ids ON e.tok = ids.port_id
LEFT JOIN master m ON lower(e.tok) = m.join_key
WHERE COALESCE(ids.join_key, m.join_key) IS NOT NULL
"""

_EXPAND = """
SELECT object_id, event_id, join_key, CAST(unnest(range(year(s), year(e) + 1)) AS INTEGER) AS year FROM (
  SELECT *, COALESCE(from_date, to_date) AS s, COALESCE(to_date, from_date) AS e FROM {src}
) WHERE s IS NOT NULL AND e >= s
"""

EXPLODE_EVENT_PORTS = _with(**_MASTER_CTES, ids=_IDS, dis=CLEAN_DISRUPTIONS) + _EXPLODE

EXPAND_EVENT_YEARS = _with(**_MASTER_CTES, ids=_IDS, dis=CLEAN_DISRUPTIONS, ex=_EXPLODE) + _EXPAND.format(src="ex")

_PE_RESOLVED = f"""
SELECT l.object_id, l.event_id, m.join_key, l.from_date, l.to_date FROM lnk l JOIN master m ON {key('l.port_name')} = m.join_key
WHERE l.port_name IS NOT NULL
UNION ALL
SELECT l.object_id, l.event_id, ids.join_key, l.from_date, l.to_date FROM lnk l JOIN ids ON {strip('l.port_id')} = ids.port_id
WHERE l.port_name IS NULL
"""

EVENTS_YEARLY = _with(
    **_MASTER_CTES, ids=_IDS, dis=CLEAN_DISRUPTIONS, ex=_EXPLODE, dy=_EXPAND.format(src="ex"),
    lnk=CLEAN_EVENT_LINKS, pr=_PE_RESOLVED, py=_EXPAND.format(src="pr"),
    a="SELECT join_key, year, count(*) AS n FROM dy GROUP BY 1, 2",
    b="SELECT join_key, year, count(*) AS n FROM py GROUP BY 1, 2",
) + """
SELECT COALESCE(a.join_key, b.join_key) AS join_key, CAST(COALESCE(a.year, b.year) AS INTEGER) AS year,
  CAST(COALESCE(a.n, 0) AS BIGINT) AS events__n_events_dis, CAST(COALESCE(b.n, 0) AS BIGINT) AS events__n_events_pe,
  CAST(COALESCE(a.n, 0) + COALESCE(b.n, 0) AS BIGINT) AS events__n_events, 1 AS events__disrupted_flag
FROM a FULL OUTER JOIN b ON a.join_key = b.join_key AND a.year = b.year
"""

COUNTRY_YEARLY_LAST = _with(
    ci=CLEAN_COUNTRY_INDEX, wi=CLEAN_WIDE_INDICATOR, bi=CLEAN_BILATERAL_INDEX,
    a=f"SELECT {key('country_name')} AS country_key, year, max({{'o': quarter_date, 'v': lsci_index}}) FILTER (WHERE lsci_index IS NOT NULL) AS m FROM ci GROUP BY 1, 2",
    b=f"SELECT {key('country_name')} AS country_key, year, max(CAST(container_traffic AS DOUBLE)) AS v FROM wi GROUP BY 1, 2",
    c=f"SELECT {key('from_country')} AS country_key, year, max({{'o': period, 't': to_country, 'v': connectivity_index}}) FILTER (WHERE connectivity_index IS NOT NULL) AS m FROM bi GROUP BY 1, 2",
    k="SELECT country_key, year FROM a UNION SELECT country_key, year FROM b UNION SELECT country_key, year FROM c",
) + """
SELECT k.country_key, CAST(k.year AS INTEGER) AS year, a.m.v AS lsci_index, b.v AS container_traffic, c.m.v AS connectivity_index
FROM k LEFT JOIN a USING (country_key, year) LEFT JOIN b USING (country_key, year) LEFT JOIN c USING (country_key, year)
"""

_CY_CTES = dict(
    ci=CLEAN_COUNTRY_INDEX, wi=CLEAN_WIDE_INDICATOR, bi=CLEAN_BILATERAL_INDEX,
    a=f"SELECT {key('country_name')} AS country_key, year, max({{'o': quarter_date, 'v': lsci_index}}) FILTER (WHERE lsci_index IS NOT NULL) AS m FROM ci GROUP BY 1, 2",
    b=f"SELECT {key('country_name')} AS country_key, year, max(CAST(container_traffic AS DOUBLE)) AS v FROM wi GROUP BY 1, 2",
    c=f"SELECT {key('from_country')} AS country_key, year, max({{'o': period, 't': to_country, 'v': connectivity_index}}) FILTER (WHERE connectivity_index IS NOT NULL) AS m FROM bi GROUP BY 1, 2",
    k="SELECT country_key, year FROM a UNION SELECT country_key, year FROM b UNION SELECT country_key, year FROM c",
    cy="""SELECT k.country_key, CAST(k.year AS INTEGER) AS year, a.m.v AS lsci_index, b.v AS container_traffic, c.m.v AS connectivity_index
      FROM k LEFT JOIN a USING (country_key, year) LEFT JOIN b USING (country_key, year) LEFT JOIN c USING (country_key, year)""",
)

COUNTRY_FANOUT = _with(
    **_MASTER_CTES, **_CY_CTES,
    ports=f"SELECT join_key, {key('country')} AS c FROM master WHERE country IS NOT NULL",
    keys="SELECT DISTINCT country_key FROM cy",
    best="""SELECT p.c, min({'r': CASE WHEN p.c = keys.country_key THEN 0 ELSE 1 END, 'k': keys.country_key}) AS b
      FROM (SELECT DISTINCT c FROM ports) p JOIN keys
        ON length(p.c) > 0 AND length(keys.country_key) > 0
       AND (contains(p.c, keys.country_key) OR contains(keys.country_key, p.c))
      GROUP BY p.c""",
) + """
SELECT p.join_key, cy.year, cy.lsci_index AS country__lsci_index, cy.container_traffic AS country__container_traffic,
  cy.connectivity_index AS country__connectivity_index
FROM ports p JOIN best USING (c) JOIN cy ON cy.country_key = best.b.k
"""

_YEARLY_CTES = dict(
    **_MASTER_CTES, ids=_IDS,
    da=CLEAN_DAILY_ACTIVITY, dt=CLEAN_DAILY_TRANSITS, pq=CLEAN_PORT_INDEX, inc=CLEAN_INCIDENTS,
    dis=CLEAN_DISRUPTIONS, ex=_EXPLODE, dy=_EXPAND.format(src="ex"), lnk=CLEAN_EVENT_LINKS, pr=_PE_RESOLVED,
    py=_EXPAND.format(src="pr"),
    obs=f"""
      SELECT ids.join_key, CAST(year(da.date) AS INTEGER) AS year FROM da JOIN ids ON {strip('da.port_id')} = ids.port_id WHERE da.date IS NOT NULL
      UNION ALL SELECT ids.join_key, CAST(year(dt.date) AS INTEGER) FROM dt JOIN ids ON {strip('dt.port_id')} = ids.port_id WHERE dt.date IS NOT NULL
      UNION ALL SELECT m.join_key, pq.year FROM pq JOIN master m ON lower({strip("replace(split_part(pq.port_name, ',', -1), '\"', '')")}) = m.join_key
      UNION ALL SELECT m.join_key, CAST(year(inc.date) AS INTEGER) FROM inc JOIN master m ON {key('inc.location_desc')} = m.join_key WHERE inc.date IS NOT NULL
      UNION ALL SELECT join_key, year FROM dy
      UNION ALL SELECT join_key, year FROM py""",
)

PANEL_SPINE = _with(**_YEARLY_CTES) + """
SELECT p.join_key, CAST(unnest(range(b.lo, b.hi + 1)) AS INTEGER) AS year, m.port_name
FROM (SELECT DISTINCT join_key FROM obs) p
CROSS JOIN (SELECT min(year) AS lo, max(year) AS hi FROM obs) b
LEFT JOIN master m ON m.join_key = p.join_key
"""

EVENT_LATEST_VERSIONS = _with(
    dis=CLEAN_DISRUPTIONS.replace("FROM disruption_events", ", CAST(editdate AS TIMESTAMP) AS edit_time FROM disruption_events"),
) + """
SELECT event_id, object_id, event_type, from_date, to_date, affectedports, edit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY edit_time DESC, object_id DESC) AS rn FROM dis
) WHERE rn = 1
"""

_DIRECTED = _with(
    bi=CLEAN_BILATERAL_INDEX,
    d="SELECT from_country AS src, to_country AS dst, avg(connectivity_index) AS weight FROM bi GROUP BY 1, 2 HAVING avg(connectivity_index) > 0",
)

GRAPH_EDGES = _DIRECTED + """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, avg(weight) AS weight, 1.0 / (avg(weight) + 1e-6) AS cost,
  CAST(count(*) AS INTEGER) AS directed
FROM d GROUP BY 1, 2
"""

WEIGHTED_DEGREE = _DIRECTED + """
SELECT node, sum(weight) AS degree FROM (SELECT src AS node, weight FROM d UNION ALL SELECT dst, weight FROM d) GROUP BY node
"""

_SQL = {
    "clean_port_registry": CLEAN_PORT_REGISTRY,
    "clean_chokepoint_registry": CLEAN_CHOKEPOINT_REGISTRY,
    "clean_gazetteer": CLEAN_GAZETTEER,
    "clean_disruptions": CLEAN_DISRUPTIONS,
    "clean_event_links": CLEAN_EVENT_LINKS,
    "clean_port_index": CLEAN_PORT_INDEX,
    "clean_country_index": CLEAN_COUNTRY_INDEX,
    "clean_bilateral_index": CLEAN_BILATERAL_INDEX,
    "clean_wide_indicator": CLEAN_WIDE_INDICATOR,
    "clean_incidents": CLEAN_INCIDENTS,
    "clean_daily_activity": CLEAN_DAILY_ACTIVITY,
    "clean_daily_transits": CLEAN_DAILY_TRANSITS,
    "port_master": PORT_MASTER,
    "activity_yearly": ACTIVITY_YEARLY,
    "transit_yearly": TRANSIT_YEARLY,
    "port_index_yearly": PORT_INDEX_YEARLY,
    "incidents_yearly": INCIDENTS_YEARLY,
    "explode_event_ports": EXPLODE_EVENT_PORTS,
    "expand_event_years": EXPAND_EVENT_YEARS,
    "events_yearly": EVENTS_YEARLY,
    "country_yearly_last": COUNTRY_YEARLY_LAST,
    "country_fanout": COUNTRY_FANOUT,
    "event_latest_versions": EVENT_LATEST_VERSIONS,
    "panel_spine": PANEL_SPINE,
    "graph_edges": GRAPH_EDGES,
    "weighted_degree": WEIGHTED_DEGREE,
}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SELECT over the raw tables."""
    return dict(_SQL)
