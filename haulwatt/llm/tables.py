"""Read the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwatt.sources.paths import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a folder, from ``data_dir``.

    ``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``benchmark`` has ``item_id`` and
    ``text``; ``pages`` has ``page_id``, ``url`` and ``html``; ``embeddings`` has ``vec_id`` and ``embedding``.
    """
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").literal
    )
