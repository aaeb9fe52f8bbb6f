"""Prepares a corpus for training: one stage after the other, each over all that the last one kept.

Every stage takes the documents that are left and returns the ones it keeps with their columns as
they were; the last one returns the packed training sequences. Stages are written as Parquet to the
shared folder named by ``spark.checkpoint.dir`` and read again, so a stage is never computed twice.

A stage tells documents apart by where they stand in the files they are read from. Rows whose doc_id is null or repeated are
therefore documents like any others, and columns beyond those that a stage reads (doc_id, text, lang,
source) may have any name. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import jobs
from tripwise.llm.exact_duplicates import exact_duplicates
from tripwise.llm.language_id import UNKNOWN, identify_language, learn_profiles
from tripwise.llm.mixing import mix_sources
from tripwise.llm.near_duplicates import near_duplicates
from tripwise.llm.packing import pack_documents
from tripwise.llm.scratch import Scratch
from tripwise.operators.joins import broadcast_if_small

#: Bits of a document's number that hold its place in a file.
_PLACE_BITS = 40


def _unused(docs: DataFrame, name: str) -> str:
    """The name, longer if the documents have a column called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number each, and its column: the number of the file a document is read from
    and its place there, which stay the same whenever and wherever the file is read."""
    row = _unused(docs, "row")
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    # One row a file, as Spark's own list of the files has.
    files = [(path, k << _PLACE_BITS) for k, (path,) in enumerate(docs.select(file).distinct().sort("file_path").collect())]
    named, first = _unused(docs, "file"), _unused(docs, "first")
    numbers = spark.createDataFrame(files, f"`{named}` string, `{first}` long")
    placed = docs.select("*", file.alias(named), place.alias(row)).join(broadcast_if_small(numbers), named)
    return placed.withColumn(row, F.col(first) + F.col(row)).drop(named, first), row


def _only(docs: DataFrame, row: str, chosen: DataFrame) -> DataFrame:
    """The numbered documents that are chosen, without their numbers."""
    return docs.join(chosen.select(row), row, "left_semi").drop(row)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that have no recognisable language."""
    profiles = learn_profiles(docs.where(~jobs.held_out()))
    docs, row = _numbered(spark, docs)
    return _only(docs, row, identify_language(docs, profiles, id_column=row).where(F.col("lang_pred") != UNKNOWN))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    docs, row = _numbered(spark, docs)
    return _only(docs, row, exact_duplicates(docs, id_column=row).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    docs, row = _numbered(spark, docs)
    return _only(docs, row, near_duplicates(docs, id_column=row).where("kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 5, 2 and 1 in turn."""
    columns, copy = docs.columns, _unused(docs, "copy")
    docs, row = _numbered(spark, docs)
    mixed = mix_sources(docs, jobs.SOURCE_WEIGHTS, id_column=row).where("copies > 0")
    copies = mixed.select(row, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(copy))
    return docs.join(copies, row).select(*(docs[c] for c in columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, placed in training sequences."""
    return pack_documents(docs, jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of tables."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
