"""peerval: peer-relative property valuation on Spark.

Ingests yearly assessment rolls and sales workbooks, builds a multi-year
panel, labels each lot over-, under- or fairly valued against the median of
its peer group, derives features, trains MLlib classifiers and produces
diagnostics and area reports. See ``peerval.plans.queries`` for the jobs.
"""

__version__ = "0.1.0"
