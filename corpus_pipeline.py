"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept; its result is stored as Parquet before the next one reads it.
The first stage numbers the rows, and the others tell them apart by that
number, because ids may repeat or be missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.exact_copies import exact_copies
from tickwise.llm.languages import UNKNOWN, identify_languages, train_languages
from tickwise.llm.mixing import draw_mix
from tickwise.llm.packing import pack_documents
from tickwise.llm.queries import vocabulary
from tickwise.llm.similar_documents import similar_documents
from tickwise.operators.positions import dense_positions
from tickwise.session import checkpoint_dir
from tickwise.sources.tables import read_table

ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Add a number that tells all rows apart and follows the id.

    Ids that are unique and never null are such numbers.  Only where they are
    not, the rows are sorted: by id, those without one last, and by text where ids are equal.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    others = [F.xxhash64(F.col(c).cast("string")) for c in ("text", "source", "lang")]
    return dense_positions(docs, [F.col("doc_id").asc_nulls_last(), *others], out=ROW)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row number is not among the ``doc_id`` of an operator's result.

    The numbers are stored first.  Spark then knows how large they are, and
    moves texts for the join only if there are too many numbers to broadcast.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/dropped-{uuid.uuid4().hex}"
    dropped.select(F.col("doc_id").alias(ROW)).write.parquet(path)
    return docs.join(spark.read.parquet(path), ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str, least_score: float = 0.5) -> DataFrame:
    """Keep documents in one recognisable language, and number them.

    Languages are learned from the labels in ``lang``.  A document goes if its text
    is null or has no letter, or if no language is as likely as ``least_score``,
    which is the case for scraps that could be of several.  Without any label only texts
    without a letter are dropped.  Ids may repeat or be missing.
    """
    docs = _numbered(docs)
    model = train_languages(docs)
    if model.languages:
        found = identify_languages(docs, model, id_col=ROW)
        return _without(docs, found.filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)))
    return docs.filter(docs["text"].rlike(r"\p{L}"))


def one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with the same text, the first by number.  Null texts count as empty."""
    return _without(docs, exact_copies(docs, id_col=ROW).filter("not kept"))


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the first by number.

    Texts of fewer than five words are near copies only if they are equal; those without words are kept.
    """
    return _without(docs, similar_documents(docs, id_col=ROW).filter("doc_id <> component_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight; some documents come repeatedly, others not at all.

    A null source is a source of its own.  Documents of equal standing are taken in the order of a hash.
    """
    return draw_mix(docs.drop(ROW))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; repeated documents are packed each time they come."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=1, with_ids=True)


STAGES = [
    ("known language", known_language),
    ("exact copies", one_of_equals),
    ("near copies", one_of_similar),
    ("mix", mixed),
    ("packed sequences", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; the stored result of the last."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{base}/{k}")
        docs = spark.read.parquet(path)
    return docs
