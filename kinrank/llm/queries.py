"""Predefined reports, each applying one operator to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kinrank.llm import recipe
from kinrank.llm.decontamination import mark_contamination
from kinrank.llm.licenses import scan_licenses
from kinrank.llm.main_text import extract_main_text
from kinrank.llm.mixing import plan_mix
from kinrank.llm.neighbours import find_nearest_neighbours
from kinrank.llm.pii import replace_pii
from kinrank.llm.quality import score_quality
from kinrank.llm.repeats import remove_duplicate_substrings
from kinrank.llm.simhash import cluster_near_duplicates
from kinrank.llm.url_filter import classify_urls
from kinrank.sources.tables import load_table


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; report per-document counts and the remainder's hash."""
    return remove_duplicate_substrings(
        load_table(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the 20% holdout set's labels from training."""
    labels = recipe.get_training_labels(load_table(spark, data_dir, "labels"))
    scored = score_quality(
        load_table(spark, data_dir, "documents"), labels, threshold=0.3
    )
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    documents = load_table(spark, data_dir, "documents")
    item_ids_expr = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return mark_contamination(
        documents, load_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their match positions."""
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "size(licenses) > 0 AS has_license", "licenses", "matches"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    return classify_urls(load_table(spark, data_dir, "pages"), recipe.URL_RULES)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and near-duplicate cluster, linking at up to 2 bits apart."""
    documents = load_table(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(
        documents, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report their positions."""
    documents = load_table(spark, data_dir, "documents")
    return replace_pii(
        documents, recipe.get_pii_secret(spark), report="entities"
    ).selectExpr("doc_id", "text", "bigint(size(entities)) AS n_entities", "entities")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    documents = load_table(spark, data_dir, "documents")
    return plan_mix(
        documents, recipe.get_source_weights(documents), recipe.MIX_CONFIG
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
