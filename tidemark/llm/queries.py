"""The corpus operators applied to whole tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.divergence import source_divergence
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.language_id import identify_languages
from tidemark.llm.license_scan import find_licenses
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_documents
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.sharding import shard_documents
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.suffix_dedup import remove_repeated_passages
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.topk import top_inner_products
from tidemark.session import new_work_dir
from tidemark.tables import read_table


def tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, copies together."""
    return shard_documents(spark, read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, and its checksum."""
    pieces = pack_documents(spark, read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back: each document's place in the corpus, and its checksum."""
    folder = new_work_dir(spark, "token-files")
    manifest = write_token_files(spark, read_table(spark, data_dir, "documents"), folder,
                                 tokenizer("word_bpe_49k.json"), end_id=2, vocab_size=49_408)
    return read_token_files(spark, manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other but for white space, and which of them stays."""
    return exact_duplicates(spark, read_table(spark, data_dir, "documents")).drop("row_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within 4 bits, step by step."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"), words=4, radius=4).drop("row_key", "kept")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 bytes that an earlier one holds are cut out."""
    return remove_repeated_passages(spark, read_table(spark, data_dir, "documents"), length=50).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them was never trained on."""
    return identify_languages(spark, read_table(spark, data_dir, "documents")).drop("row_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth embedding, among all others."""
    return top_inner_products(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents: which, how much of the wording, and where."""
    return find_licenses(spark, read_table(spark, data_dir, "documents"))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and decoded text, and the source bytes that its pieces cover."""
    pieces = encode_pieces(spark, read_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.array_max("ends").alias("source_bytes"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of one and a half times all words, with the sources in the ratio 3 to 1 to 2 by turns."""
    mix = mix_sources(spark, read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and which words set them off."""
    return source_divergence(spark, read_table(spark, data_dir, "documents"), min_docs=10, top_terms=10)
