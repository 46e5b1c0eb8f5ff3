"""Queries that run the corpus operators on a directory of tables, hashing long outputs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm.decontamination import benchmark_overlap
from kerbline.llm.exact_dedup import find_exact_duplicates
from kerbline.llm.language_id import identify_languages, train_language_model
from kerbline.llm.packing import pack_best_fit
from kerbline.llm.pii.detection import bootstrap_tagger, find_personal_data
from kerbline.llm.pii.patterns import KINDS
from kerbline.llm.simhash import find_near_duplicates
from kerbline.llm.substring_dedup import remove_repeated_windows
from kerbline.llm.suffix_dedup import remove_repeated_bytes
from kerbline.llm.tokens import tokenize_documents
from kerbline.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from kerbline.llm.web.extraction import default_extractor, extract_main_text

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents for training. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_documents(
        documents, path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` of training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, directly or through an alias."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array)).toDF("action", "host", "path")
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus and hash each document's remaining text."""
    deduped = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and digest cover pattern matches only."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(documents, bootstrap_tagger(documents)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        _sha256(format_spans(pattern_spans)).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = training_pieces(read_corpus_table(spark, data_dir, "documents"))
    summaries = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(summaries, SEQUENCE_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, stripping markup and boilerplate."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), default_extractor()
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark_overlap(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicates(documents, shingle_words=4, radius=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and hash each document's remainder."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=200
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is retained."""
    groups = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )
    return groups.withColumn("text_sha256", _sha256("content")).drop("content")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
