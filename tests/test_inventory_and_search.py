from datetime import datetime

import pytest

from hivewatch.operators import inventory as I
from hivewatch.operators import search as S
from hivewatch.operators import views as V
from hivewatch.plans import jobs
from tests.builders import inventory, inventory_lines

SITES = {
    "1": "37.7484,-122.4156",
    "2": "40.7143,-74.006",
    "3": "45.536951,-122.649971",
    "4": "37.238754,-76.509674",
}


def _line(vendor="Acme", sid="s1", made="2024-01-02", deployed="2025-09-01", note="Serviced on site. ",
          retired="2028-05-06", kind="humidity", floor="9", wing="North", hive="4",
          lat="37.238754", lon="-76.509674"):
    return ",".join([vendor, sid, made, deployed, note, retired, kind, floor, wing, hive, lat, lon])


def _meta(sid, hive="4", floor="9", wing="North", note="Serviced on site. ", kind="humidity",
          geo="site", vendor="Acme", deployed=datetime(2025, 9, 1), retired=datetime(2028, 5, 6)):
    return (vendor, sid, datetime(2024, 1, 2), deployed, note, retired, kind, floor, wing, hive,
            SITES.get(hive, "unknown") if geo == "site" else geo)


def test_csv_scan_keeps_raw_text(spark):
    # Invented inventory lines: an empty note, a carriage return, a comma inside a note, a blank line.
    rows = [(1, 1, _line(note="")), (2, 1, _line(lon="-76.5\r")), (3, 1, _line(note="a, b")),
            (4, 1, ""), (5, 1, "only,two")]
    scan = {r.line_no: r for r in I.inventory_csv_scan(inventory_lines(spark, rows)).collect()}
    assert scan[1].maintenance_history == "" and scan[1].n_fields == 12
    assert scan[2].longitude == "-76.5\r"
    assert scan[3].n_fields == 13 and scan[3].longitude == "37.238754"
    assert scan[4].n_fields == 1 and scan[4].vendor_id == "" and scan[4].sensor_id is None
    assert scan[5].n_fields == 2 and scan[5].hive is None


def test_metadata_and_rejects_partition_the_lines(spark):
    rows = [(1, 1, _line(made="2026-02-30", deployed="n/a", retired="02/14/2026")),
            (2, 1, _line(sid="")), (3, 1, _line(note="a, b")), (4, 1, ""), (5, 1, _line(made=""))]
    lines = inventory_lines(spark, rows)
    meta = {r.line_no: r for r in I.inventory_to_metadata(lines).collect()}
    rejects = {r.line_no: r.reason for r in I.inventory_line_rejects(lines).collect()}
    assert set(meta) | set(rejects) == {1, 2, 3, 4, 5} and not set(meta) & set(rejects)
    assert rejects == {2: "empty_id", 3: "field_count", 4: "field_count"}
    assert meta[1].manufacture_date is None and meta[1].deployment_date is None
    assert meta[5].manufacture_date is None
    assert meta[1].geolocation == "37.238754,-76.509674"
    assert meta[1].retirement_date is None


def test_merge_later_load_wins_and_moves_add_rows(spark):
    lines = inventory_lines(spark, [
        (1, 1, _line(note="first ")), (2, 1, _line(note="first, tie")),
        (3, 1, _line(vendor="Zed", note="z ")), (4, 2, _line(note="second ")),
        (5, 2, _line(floor="10")), (6, 3, _line(sid="s2"))])
    stored = inventory(spark, [_meta("s1", note="stored "), _meta("s9")])
    merged = I.merge_metadata(stored, I.inventory_to_metadata(lines)).collect()
    by_key = {(r.sensor_id, r.floor): r for r in merged}
    assert set(by_key) == {("s1", "9"), ("s1", "10"), ("s2", "9"), ("s9", "9")}
    assert by_key[("s1", "9")].maintenance_history == "second "
    moves = {r.sensor_id: r for r in I.sensor_moves(stored.unionByName(
        inventory(spark, [_meta("s1", floor="10", wing="north")]))).collect()}
    assert list(moves) == ["s1"] and moves["s1"].floors == ["10", "9"]
    assert moves["s1"].wings == ["North", "north"]


def test_load_changes(spark):
    lines = inventory_lines(spark, [
        (1, 1, _line(sid="s1")), (2, 1, _line(sid="new1")),
        (3, 2, _line(sid="new1", floor="12")), (4, 2, _line(sid="s1")), (5, 2, _line(sid="new2")),
        (6, 3, _line(sid="new2"))])
    stored = inventory(spark, [_meta("s1")])
    got = {r.load_id: (r.sensors, r.new_sensors, r.moved_sensors, r.unchanged_sensors)
           for r in I.inventory_load_changes(I.inventory_to_metadata(lines), stored).collect()}
    assert got == {1: (2, 1, 0, 1), 2: (3, 1, 1, 1), 3: (1, 0, 0, 1)}


def test_metadata_upsert_job_is_idempotent(spark, scratch):
    lines = inventory_lines(spark, [(1, 1, _line(note="")), (2, 2, _line(floor="10"))])
    rows = I.inventory_to_metadata(lines)
    path = f"{scratch}/metadata"
    first = sorted(tuple(r) for r in jobs.metadata_upsert(spark, path, rows).collect())
    again = sorted(tuple(r) for r in jobs.metadata_upsert(spark, path, rows).collect())
    assert first == again and len(first) == 2
    assert {r[4] for r in first} == {"", "Serviced on site. "}


def test_views_drop_only_nulls_and_sort_as_text(spark):
    rows = [_meta("a", floor="9"), _meta("b", floor="10"), _meta("c", note=""),
            _meta("d", note=None), _meta("e", wing="north")]
    meta = inventory(spark, rows)
    assert {r.sensor_id for r in V.filter_complete_metadata(meta).collect()} == {"a", "b", "c", "e"}
    by_hive = V.sensors_by_hive(meta, "4", "North").collect()
    assert [r.floor for r in by_hive] == ["10", "9", "9"]
    assert [r.sensor_id for r in by_hive] == ["b", "a", "c"]
    assert [r.sensor_id for r in V.sensors_by_id(meta).collect()] == ["a", "b", "c", "e"]
    with pytest.raises(ValueError):
        V.sensors_by_type(meta, *["x"] * 7)


def test_radius_search_sites(spark):
    meta = inventory(spark, [_meta(f"h{h}", hive=h) for h in SITES] +
                     [_meta("bad", geo="unknown"), _meta("empty", geo=""), _meta("spaced", geo=" 37.238754 , -76.509674"),
                      _meta("null", geo=None), _meta("far", geo="91,0")])
    lat, lon = 37.238754, -76.509674
    within = {km: {r.sensor_id: r.distance_km for r in S.search_geo_radius(meta, lat, lon, km).collect()}
              for km in (100, 500, 1e6)}
    assert set(within[100]) == {"h4", "spaced"}
    assert set(within[500]) == {"h2", "h4", "spaced"}
    assert abs(within[500]["h2"] - 442.89) < 0.01
    assert set(within[1e6]) == {"h1", "h2", "h3", "h4", "spaced"}


def test_radius_wraps_the_antimeridian(spark):
    meta = inventory(spark, [_meta("east", geo="0,179.95"), _meta("pole", geo="89.99,10")])
    near = {r.sensor_id: r.distance_km for r in S.search_geo_radius(meta, 0, -179.95, 50).collect()}
    assert set(near) == {"east"} and 11 < near["east"] < 11.2
    polar = S.search_geo_radius(meta, 89.99, -170, 5).collect()
    assert [r.sensor_id for r in polar] == ["pole"]


def test_text_search_whole_tokens(spark):
    meta = inventory(spark, [_meta("a", note="Service due in 30 days. "), _meta("b", note="Serviced on site. "),
                             _meta("c", note="SERVICE due: check fan. "), _meta("d", note=None),
                             _meta("e", note="Réglage du capteur effectué. ")])
    assert {r.sensor_id for r in S.search_text(meta, "maintenance_history", "SERVICE").collect()} == {"a", "c"}
    assert {r.sensor_id for r in S.search_text(meta, "maintenance_history", "réglage").collect()} == {"e"}
    assert S.search_text(meta, "maintenance_history", "reglage").count() == 0
    assert S.search_text(meta, "maintenance_history", "...").count() == 0
    assert {r.sensor_id for r in S.search_text(meta, "vendor_id", "acme").collect()} == {"a", "b", "c", "d", "e"}
    tokens = S.search_table(inventory(spark, [_meta("x", vendor="KX-201 Réglage")])).first()
    assert tokens.vendor_tokens == ["kx", "201", "réglage"]


def test_field_date_multivalued_and_limit(spark):
    meta = inventory(spark, [_meta("a", hive="4"), _meta("a", hive="2", floor="12"), _meta("b", wing="North"),
                             _meta("c", hive="1", retired=datetime(2028, 12, 31, 23, 59, 59)),
                             _meta("d", hive="1", retired=None)])
    assert S.search_field(meta, {"wing": "north"}).count() == 0
    assert S.search_field(meta).count() == 5
    dated = S.search_date_range(meta, "retirement_date", datetime(2028, 12, 31, 23, 59, 59),
                                datetime(2028, 12, 31, 23, 59, 59)).collect()
    assert [r.sensor_id for r in dated] == ["c"]
    docs = {r.sensor_id: r for r in S.search_multivalued(meta, {"hive": "2"}).collect()}
    assert list(docs) == ["a"] and docs["a"].hive == ["2", "4"] and docs["a"].floor == ["12", "9"]
    top = S.search_limit(S.search_geo_radius(meta, 37.238754, -76.509674, 500), 2).collect()
    assert [(r.sensor_id, r.hive) for r in top] == [("a", "2"), ("a", "4")]
    both = S.search_compound(meta, term=("maintenance_history", "site"), equals={"hive": "4"},
                             radius=(37.238754, -76.509674, 500.0),
                             date_range=("deployment_date", datetime(2025, 8, 1), None), n=1).collect()
    assert [r.sensor_id for r in both] == ["a"]


def test_inventory_files_round_trip(spark, scratch, tmp_path):
    from hivewatch.sources.files import read_inventory_files
    # Invented inventory file: a valid line, an empty note, a short line, CRLF endings.
    text = _line(sid="f1") + "\r\n" + _line(sid="f2", note="") + "\r\n" + "a,b\r\n"
    (tmp_path / "inv.csv").write_bytes(text.encode())
    lines = read_inventory_files(spark, str(tmp_path), load_id=4)
    meta = {r.sensor_id: r for r in I.inventory_to_metadata(lines).collect()}
    assert set(meta) == {"f1", "f2"} and meta["f2"].maintenance_history == ""
    assert meta["f1"].geolocation == "37.238754,-76.509674" and meta["f1"].load_id == 4
    assert [r.reason for r in I.inventory_line_rejects(lines).collect()] == ["field_count"]


def test_written_views_are_sorted_by_their_keys(spark, scratch):
    import glob

    import pyarrow.parquet as pq
    rows = [_meta(f"s{i}", floor=str(i % 13), hive=str(1 + i % 4), wing=["North", "South"][i % 2])
            for i in range(60)] + [_meta("n", note=None)]
    paths = V.write_lookup_views(inventory(spark, rows), f"{scratch}/views")
    for view, key in V.VIEW_KEYS.items():
        files = sorted(glob.glob(f"{paths[view]}/part-*.parquet"))
        keys = [tuple(r[c] for c in key) for f in files for r in pq.read_table(f).to_pylist()]
        assert len(keys) == 60 and keys == sorted(keys), view


def test_radius_on_searchable_table_pushes_latitude_band(spark, scratch):
    import contextlib
    import io

    from hivewatch.sources.tables import read_stored
    meta = inventory(spark, [_meta(f"h{h}", hive=h) for h in SITES])
    jobs.write_search_table(meta, f"{scratch}/searchable")
    table = read_stored(spark, f"{scratch}/searchable")
    hits = S.search_geo_radius(table, 37.238754, -76.509674, 500)
    assert {r.sensor_id for r in hits.collect()} == {"h2", "h4"}
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        hits.explain()
    pushed = buffer.getvalue().split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(lat" in pushed and "LessThanOrEqual(lat" in pushed
