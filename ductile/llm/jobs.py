"""Ready-made runs of the training-data operators over a folder of tables.

Each takes ``(spark, folder)``, where the folder holds ``<name>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ductile.llm import alignment, bpe, chat, lengths, mixture, mtree, near, quality, reputation, ring, token_store, vocabularies
from ductile.session import ensure_checkpoint_dir, new_output_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
POLICY = 2
SHARDS = 16
NEIGHBOURS = 5
# Fixed URL rules, and the suffixes under which anyone can register a name.
ALLOW = ("com/", "www.example.com/en/")
BLOCK = ("example.com/en/", "net/es/", "net/fr/")
OPEN_SUFFIXES = ("example.com", "example.net", "example.org")
# Language weights of the target mixture.
LANGUAGE_WEIGHTS = {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality.ledger(_table(spark, folder, "documents"))
    base_failed = ~quality.passes(1)
    return rows.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & quality.passes(POLICY))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, on 1/256 steps."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), _steps).alias("embedding"))
    found = mtree.top_k(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)
    return found.withColumn("score", F.col("score").cast("bigint"))


def _steps(x: Column) -> Column:
    """Whole steps of 1/256; values that are not finite stay as they are."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double"))


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its speakers."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token-length histogram of the documents, with the totals for every context limit."""
    return lengths.length_histogram(vocabularies.token_counts(_table(spark, folder, "documents"), tokenizer(BYTE_BPE)))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return each one's place and checksum, read from the files."""
    store = new_output_dir(spark, "tokens")
    token_store.write_store(_table(spark, folder, "documents"), tokenizer(WORD_BPE), store, end_id=2)
    return token_store.read_store(spark, store).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(_table(spark, folder, "documents"))


def token_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of every document, and ``more``, such as the ``ids``."""
    return bpe.encode(docs, tokenizer(BYTE_BPE), decoded=True).select(
        "doc_id", *more, (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page URL; a page is bad where the label with its id says so."""
    outcome = _table(spark, folder, "labels").where("doc_id is not null").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = _table(spark, folder, "pages").select("page_id", "url").join(outcome, "page_id", "left")
    return reputation.judge_urls(pages, ALLOW, BLOCK, OPEN_SUFFIXES).drop("url", "bad")


def source_levels() -> dict[str, Column]:
    """The mixture tree: crawled or curated, then language, then source."""
    return {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"), "lang": F.col("lang"),
            "source": F.col("source")}


def with_token_counts(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The columns (default: all) of every document and ``n_tokens``, the tokens of its text.

    Every use of the result runs the tokenizer again, so store it before using it more than once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("row")
    return vocabularies.token_counts(docs.select(row, "text"), tokenizer(BYTE_BPE), id_col="row").select("row.*", "n_tokens")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents in the target mixture, with the epoch of each use; ``n_tokens`` holds their stored token counts."""
    weights = {("crawl",): 1.0, ("curated",): 3.0} | {
        (domain, lang): w for domain in ("crawl", "curated") for lang, w in LANGUAGE_WEIGHTS.items()}
    return mixture.mix_sources(docs, source_levels(), weights, budget_share=1.0, tokens=F.col("n_tokens"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the target mixture uses, and in which epochs."""
    ensure_checkpoint_dir(spark)
    docs = with_token_counts(_table(spark, folder, "documents"), ["doc_id", "lang", "source"]).checkpoint()
    return mix_documents(docs).select("doc_id", "lang", "source", "epoch")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return ring.assign_shards(docs, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document line up."""
    return alignment.alignment_scores(_table(spark, folder, "documents"), tokenizer(BYTE_BPE), tokenizer(PIECE_BPE))
