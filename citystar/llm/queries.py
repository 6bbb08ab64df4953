"""Jobs over a folder of tables: each reads ``<root>/documents.parquet`` or ``embeddings.parquet`` whole.

Tokenizer files are looked up in ``TOKENIZER_DIR``. Intermediate tables go to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystar.llm import language, personal_data, secrets, toxicity
from citystar.llm.digest_cache import count_tokens
from citystar.llm.folds import held_out
from citystar.llm.mixing import mix, write_sizes
from citystar.llm.packing import pack_documents
from citystar.llm.periodic_runs import repeated_stretches
from citystar.llm.phrases import mine_phrases
from citystar.llm.quality import judge
from citystar.llm.shingle_join import similar_documents
from citystar.llm.token_files import read_token_files, write_token_files
from citystar.llm.tokens import tokenizer_file
from citystar.llm.vector_search import top_inner_products
from citystar.session import new_work_dir

TOKEN_LIMIT = 4096
TOXIC_FROM = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as entropy-coded token files, read them back and digest each document's ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, as_digest=True)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(_table(spark, root, "documents"), new_work_dir(spark, "token-counts"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"), new_work_dir(spark, "packing"), tokenizer_file("word_bpe_49k.json"), end_id=0)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and judge it by its language's and source's own thresholds."""
    return judge(_table(spark, root, "documents"), new_work_dir(spark, "quality"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    work_dir = new_work_dir(spark, "mixing")
    sizes = write_sizes(_table(spark, root, "documents"), f"{work_dir}/sizes")
    return mix(sizes, work_dir).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model of the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents")
    scores = toxicity.score_texts(docs, toxicity.train(docs, _table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model of those that aren't held out."""
    docs = _table(spark, root, "documents")
    predicted = language.identify(docs, language.train(docs, tokenizer_file("piece_bpe_32k.model")))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document by patterns and a model trained on their words."""
    docs = _table(spark, root, "documents")
    return personal_data.find(docs, personal_data.train(personal_data.labelled_words(docs)))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by links of a five-word shingle similarity of 0.75 or more."""
    return similar_documents(_table(spark, root, "documents"), new_work_dir(spark, "near-duplicates"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products with other vectors, for every hundredth vector."""
    return top_inner_products(_table(spark, root, "embeddings"), new_work_dir(spark, "vector-search"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document; ``base_sha256`` digests the spans that the patterns alone give."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each of ``docs``, its periodic runs: their number, the longest one, and digests of all runs and of the collapsed text."""
    runs = repeated_stretches(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *[r[k].cast("string") for k in ("start", "length", "period")])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(F.lit(""))
    found = runs.withColumn("longest", longest)
    length = -F.col("longest.shorter")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
                        F.expr("1000 * -longest.shorter div longest.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most tightly bound phrases of two or three words in each language of the documents."""
    return mine_phrases(_table(spark, root, "documents"), new_work_dir(spark, "phrases"))
