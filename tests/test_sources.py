"""Feed readers over the raw snapshot formats, and CSV round trips."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import pytest

from hookline.sources import feeds, sinks


def _dir():
    return tempfile.mkdtemp(prefix="sources-test-")


def test_verified_json_takes_first_then_filters(spark):
    d = _dir()
    # Feed entries invented for the test.
    entries = [{"url": "http://a.test/1", "verified": "no"}, {"url": "http://b.test/2", "verified": "yes"},
               {"url": "http://c.test/3", "verified": "yes"}]
    with open(os.path.join(d, "feed.json"), "w") as fh:
        json.dump(entries, fh)
    rows = feeds.read_verified_json(spark, d, limit=2).collect()
    assert [r["url"] for r in rows] == ["http://b.test/2"]


def test_line_text_filters_then_limits(spark):
    d = _dir()
    with open(os.path.join(d, "feed.txt"), "w") as fh:
        fh.write("# comment line\n  http://a.test/x \nHTTP://B.TEST\nhttps://c.test/y\nhttp://d.test\n")
    rows = feeds.read_line_text(spark, d, limit=2).collect()
    assert [r["url"] for r in rows] == ["http://a.test/x", "https://c.test/y"]


def test_ranked_zip_and_csv(spark):
    d = _dir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr("top.csv", "1,a.test\n2,\n3\n4,d.test\n")
    with open(os.path.join(d, "top.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    rows = feeds.read_ranked_zip(spark, os.path.join(d, "top.zip"), limit=3).collect()
    assert sorted((r["rank"], r["url"]) for r in rows) == [(1, "https://a.test"), (2, "https://")]
    with zipfile.ZipFile(os.path.join(d, "more.zip"), "w") as archive:
        archive.writestr("top.csv", "1,x.test\n2,y.test\n3,z.test\n")
    both = feeds.read_ranked_zip(spark, os.path.join(d, "*.zip"), limit=2).collect()
    assert sorted(r["url"] for r in both) == ["https://", "https://a.test", "https://x.test", "https://y.test"]
    with zipfile.ZipFile(os.path.join(d, "long.zip"), "w") as archive:
        archive.writestr("list.csv", "".join(f"{i}, d{i}.test \r\n" for i in range(1, 25_001)))
        archive.writestr("about.txt", "1,ignored.test\n")
    urls = {r["rank"]: r["url"] for r in feeds.read_ranked_zip(spark, os.path.join(d, "long.zip")).collect()}
    assert urls == {i: f"https://d{i}.test" for i in range(1, 25_001)}
    c = _dir()
    with open(os.path.join(c, "m.csv"), "w") as fh:
        fh.write("GlobalRank,Domain\n1,e.test\n2, \n3,f.test\n")
    got = feeds.read_ranked_csv(spark, c, limit=2, header=True).collect()
    assert [r["url"] for r in got] == ["https://e.test"]


def test_labelled_csv_and_round_trip(spark):
    d = _dir()
    with open(os.path.join(d, "in.csv"), "w") as fh:
        fh.write(' URL , Label \n"http://a.test/x,y",1\n" http://b.test ",0.0\nhttp://c.test,x\n')
    rows = feeds.read_labelled_csv(spark, d).collect()
    assert sorted((r["url"], r["label"]) for r in rows) == [("http://a.test/x,y", 1), ("http://b.test", 0)]
    bad = _dir()
    with open(os.path.join(bad, "in.csv"), "w") as fh:
        fh.write("address,label\nhttp://a.test,1\n")
    with pytest.raises(ValueError):
        feeds.read_labelled_csv(spark, bad)
    corpus = spark.createDataFrame([(1, 'http://q.test/"a",b\nc', 1), (2, "http://r.test/\tz", 0)],
                                   "row_id long, url string, label int")
    paths = sinks.write_url_corpus(corpus, _dir() + "/out")
    back = sinks.read_url_corpus(spark, paths["whole"]).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in corpus.collect())
    per_label = spark.read.options(header="true", multiLine="true", escape='"').csv(paths["by_label"])
    assert per_label.count() == 2
