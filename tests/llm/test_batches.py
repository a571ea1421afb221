"""How much text the operators let Spark hand to a Python worker at once."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tickwise.llm.exact_copies import exact_copies
from tickwise.llm.languages import identify_languages, train_languages
from tickwise.llm.similar_documents import similar_documents

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _largest_batch(docs) -> int:
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    return docs.mapInArrow(sizes, "size bigint").agg({"size": "max"}).first()[0]


@pytest.mark.parametrize("operator", [exact_copies, similar_documents, lambda docs: identify_languages(docs, train_languages(docs))])
def test_long_texts_come_in_small_batches(spark, operator):
    spark.conf.unset(SETTING)
    docs = spark.range(0, 2000, 1, 1).selectExpr("id as doc_id", "concat(repeat('word ', 2000), id) as text", "'en' as lang")
    assert operator(docs).count() == 2000
    assert _largest_batch(docs) < 5 << 20


def test_a_size_set_by_the_session_stays(spark):
    spark.conf.set(SETTING, "1m")
    try:
        exact_copies(spark.createDataFrame([(1, "a")], "doc_id bigint, text string")).collect()
        assert spark.conf.get(SETTING) == "1m"
    finally:
        spark.conf.unset(SETTING)
