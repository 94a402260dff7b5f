"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the corpus's tables. Its result is written as Parquet and read again as the
next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.language_id import corpus_model, keep_identified
from gridseries.llm.packing import packing_index
from gridseries.llm.personal_data import mask_personal_data
from gridseries.llm.simhash import keep_distinct
from gridseries.llm.source_mixing import mix_documents
from gridseries.llm.tokens import vocabulary_file
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table


def identify_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents in a language that the corpus's labels teach."""
    return keep_identified(documents, corpus_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_distinct(documents)


def mask_private_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Mask personal data; every document stays, with ``n_chars`` as its text now has."""
    return mask_personal_data(documents).withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents so that sources reach their target shares."""
    return mix_documents(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing_index(documents, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; returns the packing index.

    Stages pass on Parquet tables in a new folder beside the checkpoints.
    """
    checkpoint_dir(spark)
    written = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4().hex}"
    documents = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{written}/{number}")
        documents = spark.read.parquet(f"{written}/{number}")
    return documents
