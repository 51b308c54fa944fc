"""Jobs that run the corpus operators on the full tables of a source folder and return reports.

Reports replace texts and token ids with digests, which keeps them compact and runs comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import mixing, pii
from erario.llm.kneser_ney import KneserNeyModel
from erario.llm.language_id import LanguageIdentifier
from erario.llm.near_duplicates import duplicate_groups
from erario.llm.odd_sketches import Similarity
from erario.llm.packing import SequencePacker
from erario.llm.search import quantise_vector, top_k_neighbours
from erario.llm.sharding import assign_shards
from erario.llm.tables import read_documents, read_table

END_OF_DOCUMENT_ID = 1

# Brute-force DuckDB equivalent of ``nearest_embeddings``: compares every query with every row.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the test fold, which is excluded from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product of each embedding whose id is a multiple of 50.

    Components are scaled by 256 and rounded down, which makes scores and ties exact.
    """
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k_neighbours(vectors, queries, k=5)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix with source weights cycling through 1, 2, 3.

    The mix is the same size as the corpus and repeats each document at most three times.
    """
    sizes = mixing.compute_document_sizes(read_documents(spark, source_dir))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    return mixing.compute_copy_counts(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of three-word shingles."""
    similarity = Similarity(shingle_words=3, percent=85)
    return duplicate_groups(read_documents(spark, source_dir), similarity)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding a quarter out of training."""
    docs = read_documents(spark, source_dir)
    identifier = LanguageIdentifier.train(docs.filter(~_is_held_out(4)))
    return identifier.identify(docs, keep=["doc_id"]).select(
        "doc_id",
        _is_held_out(4),
        "lang_pred",
        "score",
        _format_spans("spans", "lang").alias("spans"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding a seventh out of training."""
    docs = read_documents(spark, source_dir)
    model = KneserNeyModel.train(docs.filter(~_is_held_out(7)))
    return model.score(docs, keep=["doc_id"]).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts together.

    Assignment depends on sizes rather than keys, so ``grown_shard`` is unpredictable and left null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = read_table(spark, source_dir, "documents").withColumn("text_crc32", checksum)
    return (
        assign_shards(docs, shards=40, keep=["doc_id", "text_crc32"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"
        )
        .withColumn("grown_shard", F.lit(None).cast("int"))
    )


def _format_spans(spans: Column | str, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s[label], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    pii_df = pii.find_personal_data(read_documents(spark, source_dir), keep=["doc_id"])
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PATTERNS),
        F.sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    placements = SequencePacker(END_OF_DOCUMENT_ID).place(
        read_documents(spark, source_dir)
    )
    return placements.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
