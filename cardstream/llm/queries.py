"""The text operators applied to a folder of tables, each as ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm import byte_bpe, centroids, decontamination, kneser_ney, line_rules, pii, secret_scan, simhash, substring_dedup, token_files, top_k, toxicity
from cardstream.llm.storage import shared_folder
from cardstream.sources.feed import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates: doc_id, fingerprint (hex), component_id, n_links."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "n_links")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    file = byte_bpe.vocabulary_file()
    encoded = byte_bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), file).select("doc_id", "ids")
    return byte_bpe.decode(encoded, file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learned from ``labels`` without the fifth of documents that is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.filter(~held_out).join(labels, "doc_id"))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, share of the item's windows, changed slots."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def _span_texts(spans: str) -> str:
    return f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by format, all spans, and a digest of those of fixed formats."""
    found = pii.find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(F.expr(_span_texts("filter(spans, s -> s.kind <> 'context')")), 256).alias("base_sha256"),
        F.expr(_span_texts("spans")).alias("spans"),
    )


#: Id that ends each document in the token files.
END_ID = 2


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents to token files and reports what the files hold: position, number and checksum of each one's ids."""
    encoded = byte_bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), byte_bpe.vocabulary_file())
    folder = shared_folder(spark, "tokens")
    token_files.write_tokens(encoded, folder, end_id=END_ID)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth one: query_id, rank, vec_id, score."""
    found = top_k.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by format, all spans, and a digest of those of fixed formats."""
    found = secret_scan.find_secrets(_table(spark, base_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{f.kind}')) as long)").alias(f"n_{f.kind}") for f in secret_scan.FORMATS],
        F.sha2(F.expr(_span_texts("filter(spans, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
        F.expr(_span_texts("spans")).alias("spans"),
    )


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from all but the tenth of documents that is held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = kneser_ney.train(docs.filter(~held_out))
    scores = kneser_ney.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones already have."""
    kept = substring_dedup.remove_repeats(_table(spark, base_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance to its centroid, and the centroid's digest."""
    found = centroids.cluster(_table(spark, base_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the rules count in each document, and whether it stays."""
    judged = line_rules.clean(_table(spark, base_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), *line_rules.COUNTS, "base_failed", "kept", "lost")
