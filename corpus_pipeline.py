"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
The first four stages only filter rows and preserve all columns, including arbitrary extra ones. IDs
may be null or duplicated, texts may be of any length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.corpus import materialize
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.exact_dedup import drop_exact_duplicates
from kerbline.llm.language_id import drop_unidentified, train_language_model
from kerbline.llm.packing import pack_best_fit
from kerbline.llm.queries import SEQUENCE_TOKENS, read_corpus_table, training_pieces
from kerbline.llm.simhash import drop_near_duplicates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or ties between two languages.

    The model is trained on rows with a ``lang`` label. Without any, no language can be identified.
    """
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID from each cluster of near-duplicates.

    Texts are linked if their SimHashes differ by at most 4 bits. Null text is treated as empty.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs, checksum and sequence position.

    Null text counts as one token, duplicate rows are each packed, and other columns are ignored.
    """
    pieces = training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
