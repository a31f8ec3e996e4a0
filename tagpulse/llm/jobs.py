"""The operators over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each job takes ``(spark, source_dir)`` and returns one result for every row of
its table.  Classifiers learn from three quarters of the documents; the rest,
chosen by a checksum of the id, is held out to measure them and marked so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    collocations, decontamination, html_text, language, packing, quality_model, repetition, secrets, sentencepieces, simhash, toxicity, url_rules,
    whitening,
)
from tagpulse.sources.feeds import table_path


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and how alike they are."""
    return decontamination.contaminated(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences, with a checksum of its token ids."""
    return packing.layout(_read(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    found = url_rules.judge(_read(spark, source_dir, "pages"))
    return found.select("page_id", "host", "path", "rule", "verdict", "pattern")


def repetition_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats itself, and whether it is kept."""
    found = repetition.repetition(_read(spark, source_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "ngram_coverage", "line_coverage")


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of each document: 0 for poor, 1 for well-written but toxic, 2 for good ones."""
    docs = _read(spark, source_dir, "documents")
    labels = _read(spark, source_dir, "labels").where(~held_out())
    model = quality_model.fit(docs, labels, F.expr("quality * (2 - toxic)"))
    return quality_model.grade(docs, model).withColumn("held_out", held_out())


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials in each document: how many of the base kinds, and where all of them are."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    base = tuple(rule.kind for rule in secrets.BASE_RULES)
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.scan(docs).select(
        "doc_id", *map(count, base),
        F.sha2(secrets.digest(F.col("secrets"), base), 256).alias("base_sha256"),
        secrets.digest(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of each document and its share."""
    docs = _read(spark, source_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract(_read(spark, source_dir, "pages"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = _read(spark, source_dir, "documents")
    model = toxicity.fit(docs, _read(spark, source_dir, "labels").where(~held_out()), F.col("toxic"))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most closely."""
    return collocations.collocations(_read(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text that they stand for."""
    found = sentencepieces.encode(_read(spark, source_dir, "documents"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vector on the leading principal components, scaled to variance one."""
    vectors = _read(spark, source_dir, "embeddings")
    model = whitening.fit(vectors)
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
