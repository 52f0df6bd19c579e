"""Turn raw documents into token ids for training, stage by stage.

Each stage reads what the one before it wrote, so a run can be resumed or inspected at any
point: toxic documents go, near copies go, repeated passages are cut out, sources are mixed to
their target weights, and the result is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm import repeated_passages, sentencepiece_codec, simhash, source_mix, toxicity
from matchbook.llm.batches import read_table
from matchbook.session import join_path, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels of ``data_dir`` finds toxic."""
    return toxicity.drop_toxic(docs, spark, data_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of texts that an earlier document already holds."""
    return repeated_passages.drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return source_mix.repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    text = F.coalesce("text", F.lit(""))
    encoded = sentencepiece_codec.encode_texts(docs, model, F.col("doc_id"), F.col("source"),
                                               F.xxhash64(text).alias("text_key"))
    return encoded.select("row.doc_id", "row.source",
                          (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          (F.xxhash64("decoded") == F.col("row.text_key")).alias("restored"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("repeated_passages", remove_repeats),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
