"""tidemark: data-quality, drift and forecast monitoring for time-ordered tables on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function, keyed by series, so one
plan checks one series or millions of them. See the README for the module map.
"""

from tidemark.session import ensure_checkpoint_dir, local_session

__all__ = ["ensure_checkpoint_dir", "local_session"]
