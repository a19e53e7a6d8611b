"""Laws of the corpus and feature-table jobs on the sf0.01 snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from hookline.operators import corpus
from hookline.plans import pipeline
from hookline.sources.tables import read_table

from .conftest import data_dir


def test_collect_url_corpus_laws(spark):
    root = data_dir("sf0.01")
    got = pipeline.collect_url_corpus(spark, root)
    rows = got.collect()
    urls = [r["url"] for r in rows]
    assert len(urls) == len(set(urls))
    sizes = {r["label"]: r["count"] for r in got.groupBy("label").count().collect()}
    assert sizes[0] == sizes[1]
    tagged = corpus.tagged_feed_urls(read_table(spark, root, "url_feed")).select("url", "label")
    ranked = read_table(spark, root, "ranked_domains").select(
        F.concat(F.lit("https://"), F.trim("domain")).alias("url"), F.lit(0).alias("label"))
    sources = tagged.unionByName(ranked).distinct()
    phishing_sources = {r["url"] for r in sources.filter("label = 1").collect()}
    legit_sources = {r["url"] for r in sources.filter("label = 0").collect()}
    for r in rows:
        assert r["url"] in (phishing_sources if r["label"] == 1 else legit_sources)
        assert r["label"] == 1 or r["url"] not in phishing_sources
        assert r["url"].startswith(("http://", "https://")) and len(r["url"]) > 10


def test_build_feature_dataset_samples_per_class(spark):
    root = data_dir("sf0.001")
    feats = pipeline.build_feature_dataset(spark, root, num_urls=50)
    sizes = {r["label"]: r["count"] for r in feats.groupBy("label").count().collect()}
    assert all(v <= 50 for v in sizes.values()) and len(feats.columns) >= 33
    assert feats.select("row_id").distinct().count() == feats.count()
