"""Long chains, stored stages, folder sources and secondary sources."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from harborcast.operators import clean, graph, panel
from harborcast.operators.components import connected_components
from harborcast.plans import graph_jobs, panel_jobs, source_jobs, stream_jobs
from harborcast.plans.workspace import Workspace
from harborcast.streaming.activity_stream import PORT_CALLS_SCHEMA, run_activity_stream


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(9000, 9001), (9001, 9000), (9002, 9002), (None, 9003)], "a long, b long")
    found = connected_components(chain.unionByName(other)).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 3001), (9000, 2)]
    assert connected_components(other.limit(0)).collect() == []


@pytest.mark.parametrize("job", ["clean_port_registry", "clean_daily_activity"])
def test_cleaned_tables_are_written_also_when_read_before(spark, sf0001, tmp_path, job):
    base = tmp_path / "tables"
    shutil.copytree(sf0001, base)
    ws = Workspace.of(spark, str(base))
    rows = ws.cleaned(job).count()
    written = getattr(source_jobs, job)(spark, str(base))
    assert written.inputFiles() and all(ws.root.split(":")[-1] in f for f in written.inputFiles())
    assert written.count() == rows


def test_prepared_tables_have_their_declared_schema(spark, sf0001, tmp_path, caplog):
    registry = spark.read.parquet(f"{sf0001}/port_registry.parquet")
    registry.write.parquet(f"{tmp_path}/good/port_registry.parquet")
    assert [r.job for r in source_jobs.prepare_sources(spark, f"{tmp_path}/good", f"{tmp_path}/out").collect()] == ["clean_port_registry"]
    assert "piracy_incidents" in caplog.text
    registry.withColumn("lat", registry.lat.cast("string")).write.parquet(f"{tmp_path}/bad/port_registry.parquet")
    with pytest.raises(TypeError, match="lat double"):
        source_jobs.prepare_sources(spark, f"{tmp_path}/bad", f"{tmp_path}/out2")


def test_one_year_alone_gives_the_same_yearly_measures(spark, sf0001, tmp_path):
    base = f"{tmp_path}/tables"
    for name in ("port_registry", "chokepoint_registry", "locode_gazetteer"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    links = spark.read.parquet(f"{sf0001}/bilateral_connectivity.parquet")
    one = links.where(links.source_file.contains("_2019q"))
    one.unionByName(links.where(links.source_file.contains("_2020q1"))).write.parquet(f"{base}/bilateral_connectivity.parquet")
    got = graph_jobs.network_features_yearly(spark, base)
    assert {r.year for r in got.select("year").distinct().collect()} == {2019, 2020}
    one.write.parquet(f"{tmp_path}/one.parquet")
    alone = graph.network_features(graph.directed_edges(clean.clean_bilateral_index(spark.read.parquet(f"{tmp_path}/one.parquet"))), with_communities=False)
    expected = panel.attach_graph_features(panel_jobs.port_master(spark, base), alone)
    rows = lambda df: sorted((r.join_key, round(r.network__degree, 5), round(r.network__closeness, 5)) for r in df.collect())
    assert rows(got.where("year = 2019")) == rows(expected)


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("port_registry", "locode_gazetteer", "chokepoint_registry"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", base / f"{name}.parquet")
    daily = spark.read.parquet(f"{sf0001}/port_calls_daily.parquet")
    daily.repartition(3).write.parquet(str(base / "port_calls_daily.parquet"))
    whole = stream_jobs.port_activity_stream(spark, sf0001).select("join_key", "year").collect()
    assert sorted(stream_jobs.port_activity_stream(spark, str(base)).select("join_key", "year").collect()) == sorted(whole)


def test_stream_uses_the_present_names_of_ports(spark, tmp_path):
    """Made-up rows: a port is renamed between two runs of one stream."""
    day = dict(date="2020/01/01 00:00:00+00", portid="p1", portcalls=3, portcalls_cargo=3, objectid=1)
    master = lambda name: spark.createDataFrame([(name, "p1")], "join_key string, port_id string")
    columns = [F.lit(day.get(f.name)).cast(f.dataType).alias(f.name) for f in PORT_CALLS_SCHEMA.fields]
    spark.range(1).select(columns).write.parquet(str(tmp_path / "in"))
    run = lambda name: run_activity_stream(spark, str(tmp_path / "in"), master(name), str(tmp_path / "out"), str(tmp_path / "progress")).collect()
    assert [r.join_key for r in run("old")] == ["old"]
    assert [(r.join_key, r.year, r.activity__vessel_calls_total__sum) for r in run("new")] == [("new", 2020, 3.0)]


def test_secondary_sources_are_cleaned(spark, sf0001):
    cargo = source_jobs.clean_cargo_volumes(spark, sf0001).where("cargo_volume_tonnes IS NOT NULL")
    assert cargo.where("cargo_volume_tonnes % 1000 <> 0 OR year NOT BETWEEN 2015 AND 2024").count() == 0 < cargo.count()
    metadata = source_jobs.clean_country_metadata(spark, sf0001)
    assert metadata.count() == 52 and metadata.where("region IS NULL OR income_group IS NULL OR special_notes IS NULL").count() == 0
    rates = source_jobs.clean_freight_rates(spark, sf0001)
    assert rates.count() == rates.select("destination", "year").distinct().count() > 0
    assert source_jobs.clean_throughput(spark, sf0001).where("year NOT BETWEEN 2015 AND 2024").count() == 0
