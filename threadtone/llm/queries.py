"""Queries that run each corpus operator on a folder of tables and reduce its output to digests.

The folder contains ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, toxic),
``benchmark.parquet`` (item_id, text) and ``pages.parquet`` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.llm.alignment import (
    align_tokens,
    count_links,
    score_links,
    store_alignments,
)
from threadtone.llm.decontamination import find_contamination
from threadtone.llm.exact_dedup import find_exact_duplicates
from threadtone.llm.line_dedup import remove_repeated_lines
from threadtone.llm.near_dedup import Similarity, find_near_duplicates
from threadtone.llm.packing import chunk_documents, estimate_group_count, pack_chunks
from threadtone.llm.quality import (
    apply_quality_rules,
    style_rules,
    with_quality_metrics,
)
from threadtone.llm.secret_model import train_secret_model
from threadtone.llm.secret_scan import LEARNED, PATTERNS, label_by_rules, scan_secrets
from threadtone.llm.substring_dedup import remove_repeated_bytes
from threadtone.llm.token_files import read_documents, write_token_files
from threadtone.llm.tokenizer_pair import TokenizerPair
from threadtone.llm.tokens import DocumentEncoder
from threadtone.llm.toxicity import score_toxicity, train_toxicity
from threadtone.llm.urls import ALLOW, BLOCK, apply_url_rules
from threadtone.runtime import work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# The (verdict, host, path) rules applied by ``url_filter``.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_word_encoder(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> DocumentEncoder:
    """Load the encoder for ``TOKENIZER_FILE``, by default from ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return DocumentEncoder(spark, path, END_ID, by_word=True)


def load_tokenizer_pair(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> TokenizerPair:
    """Load the tokenizers in ``ALIGNED_FILES``, by default from ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return TokenizerPair(spark, *(os.path.join(folder, name) for name in ALIGNED_FILES))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes all quality rules."""
    rules = {"base": F.col("base_failed")} | style_rules()
    return apply_quality_rules(
        with_quality_metrics(_read_texts(spark, folder)), rules
    ).drop("text", "rejected_by")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed runs."""
    deduplicated = remove_repeated_lines(_read_texts(spark, folder))
    run_lengths = F.transform(
        "removed_runs", lambda run: run["last"] - run["first"] + 1
    )
    return deduplicated.select(
        "doc_id",
        "text",
        _array_sum(run_lengths).alias("n_removed_lines"),
        "removed_runs",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = _read_texts(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in a packed sequence and a checksum of its token ids."""
    docs = _read_texts(spark, folder)
    chunks = chunk_documents(docs, load_word_encoder(spark)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, estimate_group_count(docs))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share 85% of their three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, folder), Similarity(words=3, percent=85)
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all its secret spans."""
    docs = _read_texts(spark, folder)
    scanned = scan_secrets(
        docs, train_secret_model(label_by_rules(docs)), whole_matches=True
    )

    def count_findings(kind: str) -> Column:
        return F.size(
            F.filter("findings", lambda finding: finding["kind"] == kind)
        ).cast("long")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    matches = F.filter("findings", lambda finding: finding["kind"] != LEARNED)
    return scanned.select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes in each document that duplicate an earlier document, and hash the rest."""
    span_lengths = F.transform(
        "removed_spans", lambda span: span["end"] - span["start"]
    )
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _array_sum(span_lengths).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``."""
    values = (F.lit(value) for rule in URL_RULES for value in rule)
    rules = spark.tvf.stack(F.lit(len(URL_RULES)), *values).toDF(
        "verdict", "host", "path"
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    path = work_folder(spark, "tokens")
    write_token_files(_read_texts(spark, folder), load_word_encoder(spark), path)
    stored = read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    overlap = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    aligned = store_alignments(
        align_tokens(_read_texts(spark, folder), load_tokenizer_pair(spark))
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_links(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    digest = F.sha2("normal_text", 256).alias("text_sha256")
    duplicate_groups = find_exact_duplicates(_read_texts(spark, folder))
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW copies AS (PARTITION BY normal)
"""


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
