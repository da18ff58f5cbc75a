"""A training corpus from raw documents, stage by stage.

Each stage works on everything that the one before it kept, and its result is
written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.contamination import find_contamination
from emporia.llm.packing import pack_pieces, token_pieces
from emporia.llm.personal import mask_personal_data
from emporia.llm.quality import fit_quality, score_quality
from emporia.llm.similar import similar_groups
from emporia.llm.tokens import tokenizer_file
from emporia.session import checkpoint_root

SEQUENCE_TOKENS = 1024
#: Words that a document must share with a benchmark item to be dropped: a short question or answer is common speech.
LEAKED_WORDS = 8


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the ``doc_id`` of ``rejected``; a document without id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, score_quality(docs, model).filter("predicted = 0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return without(docs, similar_groups(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, of at least ``LEAKED_WORDS`` equal words."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.filter(F.col("n_equal") >= LEAKED_WORDS))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders and count the characters anew, if they are recorded."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row per piece with its token ids."""
    return pack_pieces(token_pieces(docs, SEQUENCE_TOKENS, tokenizer_file(), keep_ids=True), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("similarity join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_identifiers),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; intermediate tables go to the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{number}")
    return docs
