"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import recipe
from quotelake.llm.extraction import extract_main_text
from quotelake.llm.mixing import plan_mix
from quotelake.llm.packing import bucket_pieces, tokenize_into_pieces
from quotelake.llm.quality_classifier import QualityClassifier
from quotelake.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from quotelake.llm.recipe import read_table, read_training_labels
from quotelake.llm.secret_scan import BASE_RULES, Ledger, scan_secrets
from quotelake.llm.support.frames import filter_by_ids
from quotelake.llm.vector_search import VectorIndex
from quotelake.workspace import make_unique_path


def scan_document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secret counts per base rule, a hash of those spans, and all spans.

    With a persistent `ledger_dir`, later calls are incremental and scan only new texts.
    """
    ledger = Ledger(spark, ledger_dir or make_unique_path(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents"), ledger).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, data_dir))
    scored = classifier.score(docs, recipe.MIN_QUALITY_SCORE)
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags per document. Positive examples form the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    trusted = filter_by_ids(
        docs, read_training_labels(spark, data_dir).filter("label = 1")
    )
    return apply_quality_rules(docs, LikelihoodRatio.fit(docs, trusted)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = recipe.SUBSTRING_DEDUP.apply(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
        FROM places),
    repeats AS (
        SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS starts_repeat
        FROM windows),
    verdicts AS (
        SELECT *, bool_or(starts_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN verdicts USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner product matches for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors, scale=1024).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


NEAREST_VECTORS_SQL = """
    WITH usable AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
               AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT score
          FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
    QUALIFY rank <= 10
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training sequence's document span and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return bucket_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = recipe.SIMHASH_DEDUP.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = recipe.LINE_DEDUP.apply(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text")
    )
