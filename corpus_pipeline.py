"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
and read again before the next one.  All but the last keep the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerscreen.llm import jobs
from peerscreen.session import materialize, read_table

STAGES = [
    ("quality classifier", jobs.keep_good_texts),
    ("exact dedup", jobs.drop_exact_copies),
    ("near dedup", jobs.drop_near_copies),
    ("source mix", jobs.mix_document_sources),
    ("encoding", jobs.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
