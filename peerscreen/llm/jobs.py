"""Corpus jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``.

Each reads whole tables and whole texts and returns one row per document, or
per page or mixed row where its operator does.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscreen.llm import bpe
from peerscreen.llm.benchmark_overlap import benchmark_overlap
from peerscreen.llm.exact_dedup import exact_duplicates
from peerscreen.llm.near_dedup import near_duplicates
from peerscreen.llm.pseudonyms import pseudonymize
from peerscreen.llm.quality_model import classify_quality
from peerscreen.llm.quality_rules import judge_quality
from peerscreen.llm.repeats import repeated_passages
from peerscreen.llm.source_mix import mix_sources
from peerscreen.llm.suffix_model import score_texts
from peerscreen.llm.token_links import ByteLevelTokenizer, PieceTokenizer, link_tokens
from peerscreen.llm.url_rules import judge_urls
from peerscreen.llm.whitening import whiten
from peerscreen.session import materialize, read_table

# A text is taken for good at this score or more.
GOOD_SCORE = 0.3

# Where a document stands in the mix of sources.
MIX_POSITION = "mix_position"

URL_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def tokenizer_path() -> str:
    """The vocabulary the encoding jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key() -> bytes:
    """The secret key of the pseudonyms, from PSEUDONYM_KEY.  Whoever knows it can reverse them."""
    key = os.environ.get("PSEUDONYM_KEY", "").encode()
    if len(key) < 16:
        raise ValueError("PSEUDONYM_KEY must hold a secret of 16 bytes or more")
    return key


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed base rules and by rules with guaranteed cutoffs."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), already_rejected=base_failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size("broken") == 0)).alias("kept"), "broken",
    )


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    return pseudonymize(read_table(spark, folder, "documents"), pseudonym_key())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Name, for every document, the one that stays among those with an equal text."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose word shingles agree by three quarters or more."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=5, threshold=0.75)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    decoded = encode_documents(spark, read_table(spark, folder, "documents"), folder)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every copy of passages of 200 bytes or more that occur twice in the corpus."""
    docs, key = _with_short_row_keys(read_table(spark, folder, "documents"))
    cut = repeated_passages(_of_rows(docs, key), length=200, keep="none").select(
        F.col("doc_id").alias("cut_key"), "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("sha")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    whole = docs.select("doc_id", F.col(key).alias("whole_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha"))
    return whole.join(cut, F.col("whole_key") == F.col("cut_key"), "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"),
    )


def text_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with an additive model learned from the labels."""
    scored = classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document under a suffix tree and under a model of single words."""
    return score_texts(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by a list of host and path rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(URL_RULES_SQL))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents' sources as evenly as two passes over any source allow."""
    return mix_sources(read_table(spark, folder, "documents"), max_passes=2.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 directions in which embeddings vary most, at unit variance."""
    usable = "forall(embedding, entry -> entry is not null and not isnan(entry) and abs(entry) < double('infinity'))"
    steps = "transform(embedding, entry -> cast(floor(64 * cast(entry AS double)) AS long) + 1000000)"
    vectors = read_table(spark, folder, "embeddings").filter(usable).select("vec_id", F.expr(steps).alias("x"))
    spread = whiten(materialize(vectors, "vectors"), "vec_id", components=32)
    spread = spread.select("*", F.posexplode("whitened").alias("place", "along"))
    return spread.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("along").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Link the tokens of a byte-level vocabulary with those of a piece vocabulary in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = ByteLevelTokenizer(file.read())
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        second = PieceTokenizer(file.read())
    return link_tokens(read_table(spark, folder, "documents"), first, second)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in ten-word windows of benchmark items, and in whose."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row that stays the same whenever it is read, and that column's name.

    The number is a 64-bit hash of the row's place in its file, so nothing is
    sorted or stored for it.  Among 10^9 rows two agree once in 40 runs.
    """
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key)
    try:
        return docs.select("*", place), key
    except AnalysisException:  # the rows don't come straight from files
        return materialize(docs, "rows").select("*", place), key


def _with_short_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """As ``_with_row_keys``, but whole numbers that no two rows share as ids serve as keys, as these compress better than hashes."""
    rows, key = _with_row_keys(docs)
    if dict(docs.dtypes)["doc_id"] not in ("bigint", "int"):
        return rows, key
    shared = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    return (docs.withColumn(key, F.col("doc_id")), key) if shared.isEmpty() else (rows, key)


def _of_rows(rows: DataFrame, key: str) -> DataFrame:
    """What operators read of the rows, with their keys as doc_id, so that they decide on each row."""
    return rows.select(F.col(key).alias("doc_id"), "text", "source")


def _without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose keys are in ``dropped``, a narrow table that is stored first so that its size is known."""
    return rows.join(materialize(dropped, "dropped-rows"), key, "left_anti").drop(key)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the quality model takes for bad."""
    rows, key = _with_row_keys(docs)
    scored = classify_quality(rows.select("doc_id", "text", key), read_table(spark, folder, "labels"), key=key)
    return _without(rows, key, scored.filter(F.col("score") < GOOD_SCORE).select(key))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each equal text."""
    rows, key = _with_row_keys(docs)
    copies = exact_duplicates(_of_rows(rows, key)).filter("doc_id <> keep_id")
    return _without(rows, key, copies.select(F.col("doc_id").alias(key)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of near duplicates."""
    rows, key = _with_row_keys(docs)
    copies = near_duplicates(_of_rows(rows, key), words=5, threshold=0.75).filter("doc_id <> component_id")
    return _without(rows, key, copies.select(F.col("doc_id").alias(key)))


def mix_document_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` in mixed order, those of small sources up to twice.

    The column ``mix_position``, from 0 to 1, keeps the order in later steps; a
    column of that name is replaced.
    """
    rows, key = _with_row_keys(docs.drop(MIX_POSITION))
    mixed = mix_sources(_of_rows(rows, key), max_passes=2.0).select(F.col("doc_id").alias(key), F.col("progress").alias(MIX_POSITION))
    return rows.join(materialize(mixed, "mix"), key).orderBy(MIX_POSITION, key).drop(key)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, text), and ``mix_position`` where there is one: token ids of every document, and the text they decode to."""
    tokenizer = bpe.load_tokenizer(tokenizer_path())
    names = [c for c in ("doc_id", MIX_POSITION) if c in docs.columns]
    named = docs.select(F.struct(*names).alias("doc_id"), "text")
    return bpe.round_trip(named, tokenizer).select("doc_id.*", "ids", "text")
