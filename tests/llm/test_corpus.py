from tallyhouse.llm.corpus import read_table
from tests.llm.corpora import write_corpus

SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_read_table_applies_defaults_without_overriding_session_settings(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.unset(SKEW_JOIN_KEY)
    session.conf.set(READER_BATCH_SIZE_KEY, "64")
    read_table(session, write_corpus(tmp_path), "documents")
    assert (
        session.conf.get(SKEW_JOIN_KEY),
        session.conf.get(READER_BATCH_SIZE_KEY),
    ) == ("true", "64")
