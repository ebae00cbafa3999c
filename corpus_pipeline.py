"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables. Between stages the documents are written to the shared
folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorteio.llm.components import stored
from sorteio.llm.mixing import mix_sources
from sorteio.llm.near_dedup import drop_near_duplicates
from sorteio.llm.packing import pack_texts
from sorteio.llm.quality import fit_quality, keeps, score_quality
from sorteio.llm.queries import DOMAIN, MIX_WEIGHTS, SEQUENCE_TOKENS
from sorteio.llm.secret_scan import redact_documents
from sorteio.llm.tokens import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects; without labels everything stays."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where(keeps()).select(*docs.columns)


def keep_one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by the target weights; one used in several epochs comes several times."""
    return mix_sources(docs, DOMAIN, MIX_WEIGHTS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_copy),
    ("secret scan", hide_secrets),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
