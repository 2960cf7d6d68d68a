"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercraft.llm.decontamination import find_contamination
from tiercraft.llm.exact_dedup import find_exact_duplicates
from tiercraft.llm.filter_audit import audit_filters, compute_quality_signals
from tiercraft.llm.frames import doc_id_fold
from tiercraft.llm.language_model import score_documents
from tiercraft.llm.manifest import build_manifest
from tiercraft.llm.mixing import plan_mix
from tiercraft.llm.multi_index import find_neighbours
from tiercraft.llm.near_dedup import find_near_duplicates
from tiercraft.llm.piece_codec import encode_pieces
from tiercraft.llm.pii import SEED_KINDS, detect_pii
from tiercraft.llm.substring_dedup import remove_repeated_spans
from tiercraft.llm.token_counts import count_tokens
from tiercraft.llm.toxicity import THRESHOLD, ToxicityModel

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``labels`` table, holding out a third of the ids for evaluation."""
    return ToxicityModel.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(
            ~_is_toxicity_holdout()
        ),
    )


def _is_toxicity_holdout() -> Column:
    return doc_id_fold(3) == 1


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, and report measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: email, IP address, card and phone counts, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = fit_toxicity(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a corpus-sized data mix, with source weights cycling through 1, 2 and 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the document to keep in each group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids, validated against the sentencepiece library and by round-trip decoding."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 75% similarity of five-word shingles, and flag each cluster's representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a previously seen 20-word span, and hash the remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under GRU and unigram models trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=doc_id_fold(7) == 2
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and hash the matched ids."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what each of five quality filters removes in all 120 orderings, with good and toxic counts.

    The filters reject text that is short (A), repetitive (B), heavily capitalized (C), contains symbols (D) or is a
    duplicate (E). A document with multiple labels counts as good, or toxic, if any label marks it as such.
    """
    reject_conditions = {
        "A": F.expr("n_words < 100"),
        "B": F.expr("100 * n_distinct_words < 80 * n_words"),
        "C": F.expr("100 * n_capitals > 10 * n_code_points"),
        "D": F.col("has_symbols"),
        "E": F.col("is_copy"),
    }
    label_aggs = F.expr("bool_or(quality = 1) AS is_good"), F.expr(
        "bool_or(toxic = 1) AS is_toxic"
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    signals = compute_quality_signals(
        read_table(spark, data_dir, "documents"), "lang"
    ).join(labels, "doc_id", "left")
    removal_metrics = {"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")}
    return audit_filters(signals, reject_conditions, F.col("lang"), removal_metrics)


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and inclusion proof, with its source root and the corpus root."""
    return build_manifest(read_table(spark, data_dir, "documents"))
