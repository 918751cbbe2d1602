"""The operators as jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burst.llm import alignment, bpe, decontaminate, html_text, language, lexical_search, near_duplicates, neighbours, quality, repeated_passages, toxicity, url_rules

# Which hosts and paths a crawl may keep.
URL_RULES = "VALUES ('net/', 'block'), ('example.net/en/', 'allow'), ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(rule, verdict)"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def ranks_file() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.document_near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.document_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return bpe.document_tokens(_table(spark, tables_dir, "documents"), ranks_file())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's url is allowed, and by which rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.sql(f"SELECT * FROM {URL_RULES}")).select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also occurs in the benchmark."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.benchmark_hits(docs, _table(spark, tables_dir, "benchmark")).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.document_languages(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its toxic passages."""
    return toxicity.document_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_documents(_table(spark, tables_dir, "documents"), *files)


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once in the corpus."""
    return repeated_passages.document_repeats(_table(spark, tables_dir, "documents"))
