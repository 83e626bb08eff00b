"""The operators applied to the corpus tables of a folder, whole tables and whole texts.

Each job takes ``(spark, folder)`` and returns one small row per document, conversation,
vector or piece: keys, counts and digests that can be compared between runs. The operators
themselves return texts, spans, ids and files. Tokenizer files come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import RankMerger, codec, decoder, read_vocabulary
from millrace.llm.chat import conversation_digests, format_conversations
from millrace.llm.credentials import KINDS, scan_secrets
from millrace.llm.exact_dedup import copy_groups
from millrace.llm.hard_negatives import mine_negatives
from millrace.llm.mixing import mix_shares
from millrace.llm.near_dedup import near_groups
from millrace.llm.packing import pack_documents
from millrace.llm.quality import judge_documents
from millrace.llm.repeated_passages import remove_repeats
from millrace.llm.token_files import read_token_files, write_token_files
from millrace.llm.top_k import top_products, whole_vectors
from millrace.llm.whitening import whiten
from millrace.sources.storage import new_run_dir
from millrace.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"


def vocabulary(name: str, folder: str | None = None) -> bytes:
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the unchecked kinds' spans, and all spans."""
    found = scan_secrets(read_corpus(spark, folder))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "checked")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text and the number of equal texts."""
    return copy_groups(read_corpus(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_corpus(spark, folder), vocabulary(TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near_groups(read_corpus(spark, folder), words=3, percent=85).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    vectors = whole_vectors(read_corpus(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("id % 20 = 0"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document, or an earlier place in it, has."""
    return remove_repeats(read_corpus(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good, with what its text and its site contribute."""
    documents = read_corpus(spark, folder).select("doc_id", "text", "source", "lang")
    judged, names = judge_documents(documents, read_corpus(spark, folder, "labels"))
    odds, host, path, good = (F.col(n) for n in names)
    return judged.select(
        "doc_id",
        odds.alias("text_log_odds"),
        host.alias("host_rate"),
        path.alias("path_rate"),
        good.alias("quality"),
        (good >= 0.5).alias("kept"),
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    content = vocabulary(MANY_LANGUAGES)

    def digest(batches):
        coder, back = codec(RankMerger, content, decimals=True), decoder(content)
        for batch in batches:
            for block in coder.encode(batch.column(1)):
                text, starts = back.decode(block.ids)
                ends, comma = starts[block.offsets].tolist(), block.decimal_offsets.tolist()
                decimals = memoryview(block.decimals)
                count = len(ends) - 1
                ids = [hashlib.sha256(decimals[a : max(a, b - 1)]).hexdigest() for a, b in zip(comma, comma[1:])]
                decoded = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.first : block.first + count],
                        pa.array(block.offsets[1:] - block.offsets[:-1]),
                        pa.array(ids, pa.string()),
                        pa.array(decoded, pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    documents = read_corpus(spark, folder).select("doc_id", "text")
    return documents.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, folder), path, vocabulary(TOKENIZER))
    return read_token_files(spark, path)


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns, masked text and lengths back from the result."""
    return conversation_digests(format_conversations(turns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of each document; sources weigh 3, 1, 2 in turn."""
    documents = read_corpus(spark, folder)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, (2, 3, 1))), place % 3 + 1)
    weights = documents.select("source").distinct().select("source", weight.alias("weight"))
    return mix_shares(documents, weights, share=1.5, most=2)


def negatives_of_hundredths(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its five nearest of the same label."""
    return mine_negatives(vectors, F.col("id") % 100 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four strongest directions, with the figures that tell how good the fit is."""
    return whiten(read_corpus(spark, folder, "embeddings"))
