"""Each operator applied to the whole table it is meant for: ``(spark, folder) -> DataFrame``.

The folder holds one Parquet file or folder per table: ``documents`` (doc_id,
text, lang, source, n_chars), ``embeddings`` (vec_id, embedding), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import scratch_path, stored
from ..sources.tables import read_table
from . import (bpe_lexicon, dataset_manifest, html_text, lexical_search, packing, paragraph_dedup, quality_rules,
               repeated_text, secret_scans, sentencepiece_codec, simhash_dedup, vector_dedup)


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, as ``kind:start:end``, with counts per kind and a digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scans.find_secrets(docs, scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return (found.withColumn("spans", spans)
            .select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scans.RULES],
                    F.sha2("spans", 256).alias("base_sha256"), "spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and the group that two bits of difference link it to."""
    groups = simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measurements, its failed rules as bits, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    rows = ledger.select("doc_id", "rule_ledger.*")
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes(F.col("failed"), "base")).alias("base_failed"),
                       quality_rules.passes(F.col("failed")).alias("kept"), F.col("failed").alias("failed_rules"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it is covered by 200-byte strings that also start elsewhere, and a digest of the rest."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, repeats):
            size, kept = len((text or "").encode()), repeated_text.without(text, ranges)
            rows.append((size, size - len(kept), 0 if ranges is None else len(ranges), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = repeated_text.find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that is a copy or near-copy of another, and every passage repeated inside others: where, its cluster, whether it stays."""
    return paragraph_dedup.repeats(read_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links of cosine 0.95 or more, their group, and whether it is the one to keep."""
    return vector_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def sentencepiece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids (count and checksum) and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model, into="decoded")
    return coded.select("doc_id", F.expr("length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the whole corpus for every benchmark item."""
    index = stored(lexical_search.build_index(read_table(spark, folder, "documents")), "search-index")
    found = lexical_search.search(index, read_table(spark, folder, "benchmark"), k=10)
    return found.select("item_id", "rank", "doc_id", "score")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest, the digest of the whole table, and whether the one leads to the other.

    About one document in five, picked by a checksum of its id, is checked as it would
    be after its text had lost its capital letters: a change that the proof must expose.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").withColumn("small", F.translate("text", capitals, capitals.lower()))
    leaves = docs.select("doc_id", "source", dataset_manifest.row_digest(*fields, "text").alias("leaf"),
                         F.when(changed, dataset_manifest.row_digest(*fields, "small")).alias("changed"))
    proofs = dataset_manifest.manifest(leaves)
    checked = dataset_manifest.folded(F.coalesce("changed", "leaf"), F.col("before"), F.col("after"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(dataset_manifest.siblings(F.col("before"), F.col("after")), 256)
                          .alias("proof_sha256"), checked.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-level BPE ids, encoded through the corpus's own lexicon, and its decoded text, as digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe_lexicon.encode(docs, tokenizer, bpe_lexicon.share_lexicon(docs, tokenizer), decoded="decoded")
    return (coded.select("doc_id", F.expr("length(tokens) div 4").cast("long").alias("n_tokens"),
                         F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
