"""The operators with their production settings, each over a whole table of a folder of Parquet tables.

Every job takes ``(spark, base)``, where ``base`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality,
toxic; some documents only), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.llm import chat, languages, language_model, licenses, minhash, overlap, packing, phrases, quality, repeats, simhash, turn_trie, vectors


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id as text: the same in every run and engine."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return vectors.nearest_vectors(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 20 words and more that occurred earlier."""
    marked = repeats.mark_repeats(table(spark, base, "documents").select("doc_id", "text"), window=20)
    return marked.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them; the rest is held out."""
    held_out = fold("doc_id", 7) == 2
    scored = language_model.score_texts(table(spark, base, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    found = overlap.find_overlaps(table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document as learnt from heuristic votes, and whether to keep it."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    insults = quality.learn_insults(docs, table(spark, base, "labels"))
    return quality.score_quality(docs, insults=insults).drop("text")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.scan_licenses(table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads turns and loss text back from the output, as digests to compare with the source."""
    formatted = chat.format_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()):
                read = chat.read_turns(text)
                loss = "".join(chat.unescape(text[s["start"] : s["stop"]]) for s in spans if s["loss"])
                whole = "".join(f"{role}\n{said}\n" for role, said in read)
                rows.append((len(read), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and group of near-identical documents of each document."""
    groups = simhash.near_duplicates(table(spark, base, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(table(spark, base, "documents"), default_tokenizer(), 2048), 2048)


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learnt from the labels of four fifths of them; the rest is held out."""
    docs, held_out = table(spark, base, "documents"), fold("doc_id", 5) == 0
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def corpus_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that stand together most unlike chance."""
    return phrases.mine_phrases(table(spark, base, "documents"), longest=5, least=100, top=2000)


def trie_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The trie's nodes with a digest of the ids of all conversations that end there, ascending.

    Ids are joined range by range first, so the task that hashes a frequent
    conversation's ids reads a few long texts and holds one at a time.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i, node in enumerate(nodes) if i == 0 or node != nodes[i - 1]]
            runs = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
            values = [nodes[i] for i in starts], [r[0] for r in runs], [",".join(map(str, r)) for r in runs]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.binary(), pa.int64(), pa.string()))], names=["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        result = lambda done: pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ids.encode())
            yield result(done)
        if last is not None:
            yield result([(last, digest.hexdigest())])

    known = ends.where("conv_id is not null").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = known.select("node", "conv_id").mapInArrow(joined, "node binary, first long, ids string")
    digests = runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()}).drop("node")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles; the one with the smallest id of each is kept."""
    found = minhash.near_duplicate_sets(table(spark, base, "documents"), shingle=5, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
