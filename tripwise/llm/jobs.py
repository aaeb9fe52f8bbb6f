"""Each corpus operator over the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.chat_format import perspectives
from tripwise.llm.exact_duplicates import exact_duplicates
from tripwise.llm.language_id import identify_language, learn_profiles
from tripwise.llm.mixing import mix_sources
from tripwise.llm.near_duplicates import near_duplicates
from tripwise.llm.nearest_vectors import nearest_vectors
from tripwise.llm.packing import pack, tokenized_pieces
from tripwise.llm.personal_data import KINDS as PERSONAL_KINDS
from tripwise.llm.personal_data import LEARNED as LEARNED_PERSONAL
from tripwise.llm.personal_data import personal_data
from tripwise.llm.repeated_passages import repeated_passages
from tripwise.llm.scratch import Scratch
from tripwise.llm.secrets import KINDS as SECRET_KINDS
from tripwise.llm.secrets import LEARNED as LEARNED_SECRET
from tripwise.llm.secrets import find_secrets
from tripwise.llm.spans import count_of, listed
from tripwise.llm.vector_duplicates import vector_duplicates

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_path() -> str:
    """The vocabulary that documents are packed with, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of identical texts of every document."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out()))
    return identify_language(documents, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), SOURCE_WEIGHTS).drop("copies")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenized_pieces(documents, tokenizer or tokenizer_path(), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = pack(Scratch(spark, "packing").keep(pieces), SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every embedding among those of its label with a cosine of 0.98 or more."""
    return vector_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, most=20)


def _reported(found: DataFrame, base: tuple[str, ...], learned: str) -> DataFrame:
    """Counts and a checksum of the spans that follow a fixed pattern, and the list of all spans."""
    fixed = F.filter("spans", lambda s: s["kind"] != learned)
    return found.select(
        "doc_id",
        *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(fixed, base), 256).alias("base_sha256"),
        listed(F.col("spans"), (*base, learned)).alias("spans"),
        *(c for c in found.columns if c not in ("doc_id", "spans")),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return _reported(personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")), PERSONAL_KINDS, LEARNED_PERSONAL)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, and how many are copied examples or look live."""
    return _reported(find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")), SECRET_KINDS, LEARNED_SECRET)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share passages with others, with the words of theirs that can go."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    spare = F.filter("passages", lambda p: ~p["first"])
    words = F.aggregate(spare, F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return found.select("doc_id", F.size("passages").alias("n_passages"), words.alias("spare_words"), "passages")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered from each of its speakers' perspective."""
    return perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
