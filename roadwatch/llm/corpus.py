"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.sources import files


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory, including any extra columns.

    ``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``benchmark`` has
    ``item_id`` and ``text``; and ``labels`` has ``doc_id`` and ``toxic``.
    """
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
