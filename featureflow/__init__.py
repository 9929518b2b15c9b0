"""featureflow: a feature store for event data, built on Spark.

Three stages, each a set of plain DataFrame-to-DataFrame functions that work the
same on batch and streaming DataFrames:

* ingest   -- topic records of JSON events become typed, day-partitioned event tables
              (:mod:`featureflow.operators.ingest`, :mod:`featureflow.sources.topics`);
* aggregate -- per-key features over trailing day periods as of a date
              (:mod:`featureflow.operators.offline`) and over watermarked time windows
              on streams (:mod:`featureflow.streaming.online`);
* publish  -- feature tables land as date snapshots, are copied to serving locations
              or replace a database table (:mod:`featureflow.sinks`).

Ready-made jobs that wire these together live in :mod:`featureflow.plans`.
"""

from featureflow.functions.features import CustomFeature, Feature, Op

__all__ = ["CustomFeature", "Feature", "Op"]
