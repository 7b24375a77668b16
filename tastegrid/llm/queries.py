"""Jobs that run each operator over a full table in a data directory.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
The jobs return digests instead of large outputs, so that two runs are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import bpe
from tastegrid.llm.capture_index import index_captures
from tastegrid.llm.columns import or_empty
from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tastegrid.llm.pii import find_personal_data
from tastegrid.llm.quality import assess_quality
from tastegrid.llm.recognizers import BASE_RECOGNIZERS
from tastegrid.llm.sharding import shard_by_curve
from tastegrid.llm.tokenizer import tokenize
from tastegrid.llm.tokens import token_count, resolve_tokenizer_path
from tastegrid.llm.top_k import top_inner_products
from tastegrid.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tastegrid.llm.url_filter import classify_urls
from tastegrid.llm.warc import read_archives, write_archives
from tastegrid.sources.scratch import materialize, scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
ROW_OVERHEAD_BYTES = 16

# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Advertising, adult, gambling and spam sites, which are blocked when no rule matches.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count per base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_hosts: Sequence[str] = BLOCKED_HOSTS
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    one_row = spark.range(1, numPartitions=1)
    rules = one_row.select(F.inline(F.array(*structs))).toDF("host", "path", "verdict")
    hosts = F.lit(list(blocked_hosts)).cast("array<string>")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, rules, one_row.select(F.explode(hosts).alias("host"))
    ).drop("url")


def best_matches(
    spark: SparkSession, data_dir: str, k: int = 20, step: int = 20
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each id divisible by ``step``.

    Components are first scaled by 64 and floored, which makes the scores exact integers.
    """

    def quantize(x: Column) -> Column:
        scaled = 64 * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % step == 0), vectors, k)


def _tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    tokenized = tokenize(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return chunk_documents(tokenized, SEQUENCE_TOKENS, END_ID)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum instead of its token ids."""
    chunks = _tokenize_and_chunk(docs, tokenizer_dir)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences ``pack_documents`` plans, with token ids and each chunk's ``doc_id``."""
    packed = pack_chunks(_tokenize_and_chunk(docs, tokenizer_dir), SEQUENCE_TOKENS)
    return assemble_sequences(packed, carried=["doc_id"])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def hilbert_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, clustering by language, source and size.

    The sharding strategy (``law``) is ``rows``: shards are balanced by row count. ``grown_shard``
    is null, because changing the number of shards moves every boundary.
    """
    text = or_empty("text").cast("binary")
    size = F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    docs = materialize(docs, "metadata")
    dimensions = ["lang", "source", "size"]
    return shard_by_curve(
        docs, dimensions, shards, ties=["text_crc32", "doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate cluster and link count (5-word shingles, Jaccard 0.8)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model, holding out a third of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every page in ``output``, read the archives back and index their captures."""
    pages = read_table(spark, data_dir, "pages")
    files = write_archives(pages, output or scratch_path(spark, "archives"))
    return index_captures(read_archives(files, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
        "changed",
    )


JOBS = (
    compression_quality,
    personal_data,
    bpe_round_trip,
    url_verdicts,
    best_matches,
    packed_sequences,
    hilbert_shards,
    near_duplicates,
    toxic_passages,
    archived_captures,
)
