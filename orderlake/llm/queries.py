"""Jobs over a folder of Parquet tables, one for each operator: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, language, licenses, lines, mixing, near_duplicates, phrases, quality, tokens, toxicity, urls
from orderlake.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training, to measure a model on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("found.items", lambda i: i.isNotNull())))
    return found.select("doc_id", "found.n_words", "found.n_hit", items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, named by its smallest doc_id."""
    return near_duplicates.with_class_ids(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; one in four labelled documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    judge = language.language_of(language.learn_languages(docs.where(~held_out(F.col("doc_id")))))
    return docs.select("doc_id", judge("text").alias("found")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier document has."""
    cleaned = lines.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for the quality rules, and whether each document is kept."""
    docs = read_table(spark, folder, "documents")
    judge = quality.describe(quality.learn_references(docs))
    rows = docs.select("doc_id", judge("text").alias("q")).select("doc_id", "q.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    near = F.coalesce(F.col("distance") <= quality.FARTHEST, F.lit(True))
    return rows.select("doc_id", *quality.FIELDS, failed.alias("base_failed"), (~failed & near).alias("kept"), "distance")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts, and which documents exceed 512 tokens."""
    counted = read_table(spark, folder, "documents").select("doc_id", "text", tokens.token_counts(512)("text").alias("t"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "t.n_tokens", (F.col("t.n_tokens") > 512).alias("over_limit"), "t.within_budget")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; one in four labelled documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    seen, labels = (table.where(~held_out(F.col("doc_id"))) for table in (docs, read_table(spark, folder, "labels")))
    model = toxicity.learn_toxicity(seen, labels, language.learn_languages(seen))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by site rules and by the words of their URLs."""
    pages = read_table(spark, folder, "pages")
    rules = (urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"), urls.Rule("block", "example.com/de/"), urls.Rule("allow", "org/fr/"))
    judged = urls.judge_urls(pages.select("page_id", "url"), rules, urls.learn_urls(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "odds")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = [F.array_join(f"license.{c}", ",").alias(n) for c, n in (("families", "base_labels"), ("labels", "labels"))]
    return found.select("doc_id", "license.n_words", F.col("license.n_family").alias("n_base"), "license.first_word", "license.last_word", *joined, "license.score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest fixed phrases of each language."""
    return phrases.find_phrases(read_table(spark, folder, "documents").select("text", "lang"))
