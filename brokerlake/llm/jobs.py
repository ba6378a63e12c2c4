"""Jobs that run the operators with production settings on a directory of `<table>.parquet` files or directories."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.llm.embedding_duplicates import find_near_duplicate_vectors
from brokerlake.llm.hamming_search import hamming_top_k, sign_code
from brokerlake.llm.jaccard_join import jaccard_join
from brokerlake.llm.language import fit_language_model, identify_languages
from brokerlake.llm.mixing import assign_cyclic_weights, plan_mixture, word_count
from brokerlake.llm.packing import pack_documents, explode_pieces
from brokerlake.llm.page_differencing import extract_main_text
from brokerlake.llm.token_records import read_token_records, write_token_records
from brokerlake.llm.tokens import TextEncoder
from brokerlake.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, url_path
from brokerlake.operators.joins import lookup
from brokerlake.sources.scratch import create_temp_dir

NUM_FOLDS = 5
QUERY_ID_STEP = 20
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `table_dir`."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def load_text_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return TextEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    """Build the production mixture plan for `docs`, with sizes measured in words."""
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    return plan_mixture(
        doc_sizes,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=BUDGET_SHARE,
        max_repeats=MAX_REPEATS,
    )


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are `held_out` from training so that accuracy can be measured."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_sign_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding, by Hamming distance between sign codes."""
    embeddings = read_table(spark, table_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return hamming_top_k(codes.filter(F.col("id") % QUERY_ID_STEP == 0), codes)


def embedding_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.95, and flag the first of each as `kept`."""
    components = find_near_duplicate_vectors(read_table(spark, table_dir, "embeddings"))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        read_table(spark, table_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each document's near-duplicate class and link count, using 5-word shingles at Jaccard >= 0.8."""
    return jaccard_join(read_table(spark, table_dir, "documents"))


def source_mixture(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mixture."""
    plan = build_mixture_plan(read_table(spark, table_dir, "documents")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def stored_token_digests(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as records, then read them back and return their checksums."""
    records_dir = output_dir or create_temp_dir(spark, "token-records")
    write_token_records(
        read_table(spark, table_dir, "documents"),
        records_dir,
        load_text_encoder(spark, tokenizer_dir),
    )
    return read_token_records(spark, records_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to host reputation.

    A page's URL path ends with the id of its document. If that document is labelled toxic or low quality, the page
    counts as bad. Pages without a label do not affect reputation.
    """
    pages = read_table(spark, table_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(\.html|/)?\z", 1).try_cast(
        "long"
    )
    is_bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = (
        read_table(spark, table_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_or(is_bad).alias("is_bad"))
    )
    labelled_pages = lookup(
        pages.withColumn("doc_id", doc_id), labels, "doc_id", "inner"
    )
    verdicts = filter_urls(pages, labelled_pages, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_bound"
    )


def packed_pieces(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return the position of each document piece."""
    sequences = pack_documents(
        read_table(spark, table_dir, "documents"),
        load_text_encoder(spark, tokenizer_dir),
    )
    pieces = explode_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
