"""Token-id files for training: ids packed by Simple-8b, documents in ``doc_id`` order.

A collection is a folder of Parquet files, so that Spark commits it whole and
any store can hold it. A row is one document:

=============  ==============================================================
``shard``      number of the file's part of the ``doc_id`` range, ascending
``start``      ids of the shard's earlier documents
``n_tokens``   ids of the document, the end id included
``words``      little-endian 64-bit Simple-8b words
``blocks``     ids before each block of 128 words, little-endian 32-bit
``escapes``    values of more than 60 bits, little-endian 64-bit
=============  ==============================================================

Edge cases: a missing or empty text holds only the end id; documents without a
``doc_id`` come first; rows that repeat a ``doc_id`` each stay, in the order of
their texts; other columns are not written.
"""

from __future__ import annotations

import os
import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import read_vocabulary
from .pieces import PieceEncoder, one_per_worker, slices
from .simple8b import block_offsets, pack, unpack_all

# The library takes long for a new piece, so more of them are remembered than elsewhere: some 250 MB.
REMEMBERED_PIECES = 1_200_000

_FILE_COLUMNS = ("shard int, start long, n_tokens long, words binary, blocks binary, escapes binary")


@one_per_worker
def _library_encoder(vocabulary: str) -> PieceEncoder:
    """The tokenizers library on distinct pieces; one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return PieceEncoder(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], REMEMBERED_PIECES)


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Encode every text and write the collection to the new folder ``path``.

    Texts are dealt out by ranges of ``doc_id`` and encoded after the shuffle:
    packed ids are larger than compressed text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.select("doc_id").dtypes[0][1]

    def encode(batches):
        encoder = _library_encoder(vocabulary.value)
        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                ids, offsets = with_end_ids(*encoder.encode(part.column("text")), end_id)
                words, first, escapes = pack(ids, offsets)
                sizes = np.diff(offsets)
                own = [words[a:b] for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(sizes), shard, np.int32)),
                     pa.array(written + offsets[:-1]), pa.array(sizes),
                     pa.array([w.tobytes() for w in own], pa.binary()),
                     pa.array([block_offsets(w).astype("<u4").tobytes() for w in own], pa.binary()),
                     pa.array([escapes.tobytes()] * len(sizes), pa.binary())],
                    ["doc_id", "shard", "start", "n_tokens", "words", "blocks", "escapes"])
                written += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, f"doc_id {kind}, {_FILE_COLUMNS}").write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a collection, ``start`` counting from its first id instead of the shard's."""
    rows = spark.read.parquet(path)
    in_order = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = shards.select("shard", F.coalesce(F.sum("ids").over(in_order), F.lit(0)).alias("before"))
    # One row per written file.
    return rows.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_checksums(collection: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from its decoded ids."""
    kind = collection.select("doc_id").dtypes[0][1]

    def check(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("escapes", "words", "n_tokens")))
            sums = []
            for escapes, same in groupby(rows, key=itemgetter(0)):
                _, words, lengths = zip(*same)
                sums += [zlib.crc32(ids.astype("<u4").tobytes()) for ids in unpack_all(words, escapes, lengths)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return collection.select("doc_id", "start", "n_tokens", "words", "escapes").mapInArrow(
        check, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
