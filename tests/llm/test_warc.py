"""Archives read back, and their files compared byte for byte, on made-up pages."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from supplyline.llm import warc

PAGES = "page_id long, url string, html string, file string"
LONG = "<p>Ünïcode and more</p>" * 60


def folder() -> str:
    return tempfile.mkdtemp(prefix="warc-")


def files(place: str) -> dict[str, bytes]:
    return {name: open(os.path.join(place, name), "rb").read() for name in sorted(os.listdir(place)) if name.endswith(".gz")}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://example.com/{i}", f"{i} " * (i * 7), "extra") for i in range(120)]
    rows += [(i, "http://example.com/copy of\r\nit", LONG, "extra") for i in range(200, 260)]
    rows += [(300, None, None, ""), (301, "", "", ""), (302, "a", "short", ""), (303, "b", "short", ""), (304, "c", "WARC/1.1\r\n\r\n" * 9, ""), (-5, "d", "x" * 3_000_000, "")]
    return spark.createDataFrame(rows, PAGES)


def test_pages_come_back_whole(spark, pages):
    place = folder()
    manifest = warc.write_archives(pages, place, range_bytes=20_000, file_bytes=2_000).collect()
    found = {r.page_id: r for r in warc.read_archives(spark, place).collect()}
    given = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert found.keys() == given.keys() and sum(m.records for m in manifest) == len(given)
    for page_id, html in given.items():
        row = found[page_id]
        copies = [i for i, other in given.items() if other == html] if len(html) >= 1000 else [page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if page_id == max(copies) else ("revisit", max(copies)))
        assert bytes(found[row.refers_to or page_id].payload) == html
    assert found[300].url is None and found[200].url == "http://example.com/copy%20of%0D%0Ait"
    assert len(manifest) > 5 and {m.file for m in manifest} == files(place).keys()


def test_the_same_pages_give_the_same_files(spark, pages):
    first, second = folder(), folder()
    warc.write_archives(pages.repartition(7), first, range_bytes=20_000, file_bytes=2_000)
    warc.write_archives(pages.orderBy(F.rand(1)).coalesce(2), second, range_bytes=20_000, file_bytes=2_000)
    assert files(first) == files(second)


def test_empty_and_repeated_pages(spark, pages):
    place = folder()
    assert warc.write_archives(pages.where("false"), place).count() == 0 and warc.read_archives(spark, place).count() == 0
    place, twice = folder(), pages.where("page_id in (1, 259)")
    warc.write_archives(twice.unionByName(twice), place)
    assert sorted((r.page_id, r.record_type) for r in warc.read_archives(spark, place).collect()) == [(1, "response")] * 2 + [(259, "response")] * 2


def test_a_stopped_job_leaves_no_manifest(spark, pages):
    place = folder()
    broken = pages.withColumn("html", F.when(F.col("page_id") == 50, F.raise_error(F.lit("stopped"))).otherwise(F.col("html")))
    with pytest.raises(Exception, match="stopped"):
        warc.write_archives(broken, place)
    assert not os.path.exists(os.path.join(place, "manifest")) and not files(place)


def test_a_damaged_payload_is_reported(spark, pages):
    place = folder()
    warc.write_archives(pages.where("page_id = 60"), place)
    name, data = files(place).popitem()
    with open(os.path.join(place, name), "wb") as out:
        out.write(gzip.compress(gzip.decompress(data).replace(b"60 60", b"60 61", 1)))
    with pytest.raises(Exception, match="page 60 does not match"):
        warc.read_archives(spark, place).collect()
