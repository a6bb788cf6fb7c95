"""From raw documents to training sequences, in stages that are each written before the next one starts."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import jobs
from eventlens.session import run_folder

#: Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last returns packed pieces.
STAGES = [
    ("quality classifier", jobs.good_documents),
    ("near duplicates", jobs.distinct_documents),
    ("benchmark decontamination", jobs.uncontaminated_documents),
    ("secrets", jobs.redacted_documents),
    ("packing", jobs.training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. What a stage wrote stays, so a failed run shows where it ended."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
