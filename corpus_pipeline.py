"""From raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept and returns those that
it keeps, changed where that is its task.  Stages hand over Parquet tables, so a failed one can be
run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.exact_dedup import ROW, exact_duplicates, keep_one_of_each, numbered
from strata.llm.packing import pack_documents
from strata.llm.pii import redact_pii
from strata.llm.simhash import near_duplicates
from strata.llm.storage import stored, table
from strata.llm.toxicity import drop_toxic, held_out, learn_toxicity


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the table ``labels`` doesn't find toxic."""
    return drop_toxic(docs, learn_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    docs = numbered(docs)
    copies = exact_duplicates(docs, id_col=ROW)
    return keep_one_of_each(docs, copies.selectExpr(f"doc_id AS {ROW}", "keep_id AS group"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    docs = numbered(docs)
    copies = near_duplicates(docs, id_col=ROW)
    return keep_one_of_each(docs, copies.selectExpr(f"doc_id AS {ROW}", "component_id AS group"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of near-equal length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
