"""Jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.llm import (benchmarks, byte_pairs, infilling, language, licenses, packing, pages, phrases, quality, simhash,
                             substrings, surrogates, tokens)
from canteencast.session import run_dir, shared_dir

#: Secret for surrogates where the session sets none in ``spark.canteencast.surrogateKey``.
DEFAULT_KEY = "canteencast"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder, in a session that is ready for checkpoints."""
    shared_dir(spark)  # the operators checkpoint to shared storage
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document left after removing 20-word passages that occur earlier."""
    kept = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~F.coalesce(held_out, F.lit(False))), language.default_vocabulary())
    return language.identify(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and quality verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.rate_quality(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files and list what the files hold."""
    docs, path = read_table(spark, data_dir, "documents"), run_dir(spark, "tokens")
    tokens.write_tokens(docs, path, tokens.default_tokenizer(), end_id=2)
    return tokens.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokens.default_tokenizer())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return pages.extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmarks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.canteencast.surrogateKey", DEFAULT_KEY)


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, surrogate_key(spark), "kinds").withColumn("n_replaced", F.size("kinds").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    ranks = byte_pairs.default_ranks()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_corpus(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of the output and the restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words that stand together more often than chance explains, per language."""
    return phrases.find_phrases(read_table(spark, data_dir, "documents"))
