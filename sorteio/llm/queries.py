"""Each text operator applied to its whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sorteio.llm.ann_search import nearest_by_cosine
from sorteio.llm.exact_search import largest_inner_products
from sorteio.llm.html_text import extract_main_text
from sorteio.llm.mixing import mix_sources
from sorteio.llm.near_dedup import near_duplicates
from sorteio.llm.packing import pack, tokenize_pieces
from sorteio.llm.quality import fit_quality, keeps, score_quality
from sorteio.llm.repeats import remove_repeats
from sorteio.llm.secret_scan import scan_documents
from sorteio.llm.source_audit import audit_sources
from sorteio.llm.token_codes import read_document_digests, write_token_codes
from sorteio.llm.tokens import tokenizer_file
from sorteio.llm.whitening import fit_whitening, whiten
from sorteio.session import fresh_location

SEQUENCE_TOKENS = 2048
NEIGHBOURS = 5
WHITENED_COMPONENTS = 4

# One source is a bulk crawl; all others are curated collections.
DOMAIN = "CASE WHEN source = 'src0' THEN 'crawl' WHEN source IS NOT NULL THEN 'curated' END"
MIX_WEIGHTS = {
    ("crawl",): 0.3, ("curated",): 0.7,
    **{(domain, lang): weight for domain in ("crawl", "curated") for lang, weight in (("en", 0.6), ("de", 0.15), ("fr", 0.15), ("es", 0.1))},
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def strings_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the bytes covered by 200-byte strings that repeat in the corpus, as checksums."""
    found = remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _in_256ths(embedding: F.Column) -> F.Column:
    """Each finite entry as a whole number of 256ths, rounded down; others become null."""
    return F.transform(embedding.cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256).cast("double")))


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The largest integer inner products of every 50th vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", _in_256ths(F.col("embedding")).alias("embedding"))
    return largest_inner_products(vectors, F.col("vec_id") % 50 == 0, NEIGHBOURS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, and which ones a filter keeps."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs.select("doc_id", "text", "lang", "source", "n_chars"), fit_quality(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "text_score", "page_score", "quality_score", keeps().alias("keep"))


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours by cosine of every 50th vector."""
    return nearest_by_cosine(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back: place, length and checksum of each."""
    path = fresh_location(spark, "token-codes")
    write_token_codes(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_document_digests(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources meet their target weights."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, DOMAIN, MIX_WEIGHTS).select("doc_id", F.expr(DOMAIN).alias("domain"), "lang", "source", "epoch")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    pieces = tokenize_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, open and encoded."""
    found = scan_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_size")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's whitened coordinates and its distance from the mean, in exact whole numbers.

    A distance that a long cannot hold is null.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", _in_256ths(F.col("embedding")).alias("embedding"))
    fitted = fit_whitening(vectors, WHITENED_COMPONENTS)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    count = F.lit(fitted.count).cast("long")
    apart = F.zip_with("embedding", F.array(*[F.lit(float(s)) for s in fitted.sums]),
                       lambda x, s: F.try_subtract(F.try_multiply(count, x.try_cast("long")), s.try_cast("long")))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    rows = whiten(vectors, fitted).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source differ from those of every other source of its language."""
    return audit_sources(_table(spark, folder, "documents"))
