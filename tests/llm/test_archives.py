import gzip
import hashlib
import random

import pytest

from hivewatch.llm.archives import capture_index, merge_runs, url_key, write_archives


def test_archives_give_back_every_capture_in_order(spark, scratch):
    pages = [(i, f"http://www.site{i % 4}.org/a b?{i % 3}", chr(97 + i % 5) * 1500) for i in range(60)]
    pages += [(70, None, None), (71, "http://é.fr", ""), (72, "x\r\ny: z", "WARC/1.1\r\n\r\n\r\nné"), (73, "", "b" * 999), (74, "", "b" * 999)]
    table = spark.createDataFrame([*pages, (None, "http://lost", "x")], "page_id long, url string, html string").repartition(5)
    write_archives(table, scratch, "page_id")
    found = capture_index(spark, f"{scratch}/part-*", range_entries=7).collect()
    assert [r.key for r in found] == sorted(r.key for r in found)
    latest = {html: i for i, _, html in pages}
    expected = {}
    for i, _, html in pages:
        data, again = (html or "").encode(), len(html or "") >= 1000 and latest[html] != i
        expected[f"urn:capture:{i}"] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                                        f"urn:capture:{latest[html]}" if again else None, None if again else True)
    assert len(found) == len(pages)
    assert {r.record_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact) for r in found} == expected


def test_archives_of_others_are_read_and_damage_is_noticed(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nHello"
    record = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.org\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nxy\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(record))
    (tmp_path / "empty.warc").write_bytes(b"")
    row, = capture_index(spark, f"file://{tmp_path}/*").collect()
    assert (row.url, row.payload_bytes, row.payload_digest, row.start) == ("http://a.org", 5, hashlib.sha1(b"Hello").hexdigest(), len(info))
    (tmp_path / "b.warc").write_bytes(record[:-10])
    with pytest.raises(Exception, match="cut off"):
        capture_index(spark, f"file://{tmp_path}/*").collect()


def test_addresses_sort_by_host_from_last_part_to_first():
    assert url_key("HTTPS://www.News.Example.com:80/A?b#c") == "com:80,example,news)/a?b"
    assert (url_key("http://a.org"), url_key(None), url_key("page")) == ("org,a)/", "", "page")


def test_runs_merge_into_one_order():
    draw = random.Random(3)
    for count in range(9):
        runs = [sorted((draw.randrange(20), i) for _ in range(draw.randrange(6))) for i in range(count)]
        assert list(merge_runs(map(iter, runs))) == sorted(row for run in runs for row in run)
