"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``), ``pages`` (``page_id, url, html``) and ``embeddings``
(``vec_id, embedding, label``).
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    try_sum,
    xxhash64,
)

from farflung.llm import bpe
from farflung.llm.decontamination import build_index, contamination, find_matches
from farflung.llm.extraction import extract_text, learn_wrappers
from farflung.llm.lexical_search import Bm25, rank_documents
from farflung.llm.line_dedup import remove_repeated_lines
from farflung.llm.near_dedup import find_duplicate_classes
from farflung.llm.neighbours import nearest_by_inner_product
from farflung.llm.packing import pack_pieces
from farflung.llm.quality import fit_quality, score_quality
from farflung.llm.sharding import assign_shards
from farflung.llm.tokens import ID_BYTES, token_pieces
from farflung.llm.toxicity import SeverityModel, fit_severity, score_severity
from farflung.llm.vector_codes import compress
from farflung.plans.checkpoints import compact_snapshot
from farflung.plans.joins import lookup_join

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
WINDOW_WORDS = 10
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
MAX_SEVERITY = 0.5
MIN_QUALITY = 0.3
N_RANKED = 50
RANKING = Bm25(k1_tenths=20, b_percent=50)
CODE_PARTS = 4
CODEBOOK_ROUNDS = 4

# DuckDB reference query for `benchmark_contamination`, computed without an index.
CONTAMINATION_SQL = r"""
WITH texts AS (
  SELECT 'doc' AS kind, doc_id, NULL AS item_id, text FROM documents
  UNION ALL SELECT 'item', NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
  SELECT *, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS (
  SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
    range(greatest(len(words) - 9, 1)),
    lambda i: array_to_string(words[i + 1:i + 10], ' '))) AS phrase
  FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
  SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
    range(len(words) - width + 1),
    lambda i: array_to_string(words[i + 1:i + width], ' '))) AS phrase
  FROM split, (SELECT DISTINCT width FROM windows) WHERE kind = 'doc'
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
  FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (width, phrase))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE kind = 'doc'
"""

# DuckDB reference query for `ranked_documents`, computed by scoring every document.
RANKING_SQL = r"""
WITH texts AS (
  SELECT 'doc' AS kind, doc_id, NULL AS item_id, text FROM documents
  UNION ALL SELECT 'item', NULL, item_id, text FROM benchmark
), counts AS (
  SELECT kind, doc_id, item_id, term, count(*) AS tf
  FROM (SELECT *, unnest(regexp_extract_all(
          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
        FROM texts)
  GROUP BY ALL
), postings AS (
  SELECT doc_id, term, tf, sum(tf) OVER (PARTITION BY doc_id) AS n,
         count(*) OVER (PARTITION BY term) AS df,
         count(DISTINCT doc_id) OVER () AS n_docs, sum(tf) OVER () AS n_terms
  FROM counts WHERE kind = 'doc'
), scores AS (
  SELECT item_id, doc_id, sum(
    floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
    * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))))::BIGINT AS score
  FROM postings JOIN (SELECT item_id, term FROM counts WHERE kind = 'item') USING (term)
  GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_packing_manifest(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the packed position of each document piece, with a checksum instead of its token ids.

    ``tokenizer_folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = _tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    pieces = token_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def train_severity_model(docs: DataFrame, folder: str) -> SeverityModel:
    """Train a toxicity model on ``docs``, using ``labels.toxic`` as the severity grade."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_severity(docs, labels.select("doc_id", col("toxic").alias("label")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into sequences of 2,048 tokens."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts together."""
    content = coalesce("text", lit("")).cast("binary")
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    # A hash collision is harmless: it only puts two different texts in the same shard.
    sharded = assign_shards(
        doc_sizes, N_SHARDS, col("size"), col("text_hash"), col("doc_id")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of each page using the wrapper learned for its host."""
    pages = read_table(spark, sf_dir, "pages")
    texts = extract_text(pages, learn_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = build_index(read_table(spark, sf_dir, "documents"))
    matches = find_matches(index, read_table(spark, sf_dir, "benchmark"), WINDOW_WORDS)
    return contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove document lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 20th embedding, find the 20 nearest other embeddings by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings").selectExpr(
        "vec_id AS id", "embedding AS vec"
    )
    queries = vectors.where(col("id") % QUERY_STRIDE == 0)
    neighbours = nearest_by_inner_product(vectors, queries, N_NEIGHBOURS)
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates and flag the document to keep in each cluster."""
    classes = find_duplicate_classes(read_table(spark, sf_dir, "documents"))
    return classes.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity, most likely grade and ``toxic`` flag."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_severity(docs, train_severity_model(docs, sf_dir))
    is_toxic = (col("expected_severity") > MAX_SEVERITY).alias("toxic")
    return scores.select("doc_id", "expected_severity", "grade", is_toxic)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a fifth of the labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    train_labels = labels.where(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    scores = score_quality(docs, fit_quality(docs, train_labels))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, N_RANKED, RANKING)


def encoded_documents(
    spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(
        _tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_folder)
    )
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        expr(f"length(ids) DIV {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantise each embedding to a four-byte code and report the error per vector and per label."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.selectExpr("vec_id AS id", "embedding AS vec", "label")
    codes, codebooks, _ = compress(vectors, CODE_PARTS, n_rounds=CODEBOOK_ROUNDS)
    label_errors = compact_snapshot(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return lookup_join(codes, label_errors, ["label"]).select(
        col("id").alias("vec_id"),
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _tokenizer_path(file_name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
