"""hookline: phishing-URL analytics on Spark.

Feeds of labelled URLs are cleaned, joined to WHOIS, DNS and crawl
snapshots, turned into 30 model features, split by domain, preprocessed,
used to train and compare classifiers, explained with Shapley values and
scored in batch or as a stream.  Everything is a DataFrame job; see the
README for the module map.
"""

__all__ = ["session", "schema"]
