"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``.  Its result is written
as Parquet and read back as the next stage's documents, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import mixing, near_duplicates, packing, pseudonyms, quality_votes
from tillpoint.llm.common import read_documents, tune
from tillpoint.sources.sinks import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    model = quality_votes.fit(docs, read_documents(spark, data_dir, "labels"))
    return docs.where(quality_votes.quality_score(docs, model) >= quality_votes.KEEP_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id stay.

    Of rows that share their id and text, one stays.
    """
    tune(spark)
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Only documents whose id is repeated are compared by their texts.
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    copies = materialize(copies, "near-copies")
    once = docs.join(copies.union(repeated), "doc_id", "left_anti").select(docs.columns)
    again = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms.

    The session setting ``spark.tillpoint.pseudonym.key`` holds the secret key; the default only fits trials.
    """
    return pseudonyms.pseudonymize(docs, spark.conf.get("spark.tillpoint.pseudonym.key", pseudonyms.KEY)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: a row for each time that a document is used, the last one cut to the words taken."""
    return mixing.mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    tune(spark)
    pieces = materialize(packing.tokenize_pieces(docs, packing.tokenizer_file(), ids=False), "pieces")
    return packing.pack(pieces, ["doc_id", "piece", "ids_crc32"])


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over a folder's documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
