"""The operators applied to the landed text tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.llm.filter_audit import audit_filters
from obsrelay.llm.language import identify_languages
from obsrelay.llm.license_scan import scan_licenses
from obsrelay.llm.mixing import mixing_rates
from obsrelay.llm.packing import pack_documents
from obsrelay.llm.periodic_runs import collapse_runs
from obsrelay.llm.quality import judge_quality
from obsrelay.llm.repeated_sentences import repeated_spans
from obsrelay.llm.simhash import near_copy_groups
from obsrelay.llm.suffix_tree_scoring import score_documents
from obsrelay.llm.url_rules import UrlRule, judge_urls
from obsrelay.llm.vector_search import top_matches
from obsrelay.llm.web_archive import read_archive, write_archive
from obsrelay.session import run_path
from obsrelay.sources.tables import read_table


def fold(folds: int):
    """Which of so many folds a document belongs to, by its id's text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out and training likelihood of every document; one document in five is held out."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs.withColumn("held_out", fold(5) == 1))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"), width=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in an earlier document already, as byte ranges to cut from the later ones."""
    return repeated_spans(read_table(spark, tables_dir, "documents")).drop("row_key")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of up to 2048, with a digest of each piece."""
    return pack_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix whose sources weigh 1, 2 and 3 in turn."""
    rates = mixing_rates(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most=3)
    return rates.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; one document in four is held out of the labelled samples."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs.withColumn("held_out", fold(4) == 2)).drop("row_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures, posterior quality and whether it is worth keeping."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept"
    )


URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    rules = spark.createDataFrame([(r.host, r.path, r.verdict) for r in URL_RULES], "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for one embedding in fifty."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, with how much of the notice is there and where."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order they could run in."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with digests of all its runs and of its text without repetitions."""
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's archive record, read back from an archive that keeps each payload once."""
    archive = run_path(spark, "archives")
    write_archive(read_table(spark, tables_dir, "pages"), archive)
    return read_archive(spark, archive).drop("headers")
