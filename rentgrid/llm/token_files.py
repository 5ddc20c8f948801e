"""Token ids stored as bit-plane shuffled, compressed chunks with an index.

Ids are cut into blocks of fixed size. Within a block, plane k holds the k-th byte of every id, so the
mostly zero high bytes and the skewed low bytes compress apart, each plane with zstandard. A chunk is
a run of whole documents with its own index (document ids and token counts, plane lengths), so it can
be read without its neighbours. Chunks are rows of a Parquet table: Spark commits them, on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.tokens import encoder, tokenizer_file
from rentgrid.session import fresh_folder
from rentgrid.sources.tables import read_table

BLOCK_IDS = 1 << 16
_CHUNK_BYTES = 1 << 22


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of 32-bit ids, block after block, and the length of each plane."""
    packer, planes = zstandard.ZstdCompressor(level=3), []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [packer.compress(np.ascontiguousarray(block[:, k]).tobytes()) for k in range(4)]
    return b"".join(planes), [len(plane) for plane in planes]


def unpack_ids(data: bytes, lengths: list[int]) -> np.ndarray:
    """The ids that `pack_ids` packed."""
    reader, planes, at = zstandard.ZstdDecompressor(), [], 0
    for length in lengths:
        planes.append(np.frombuffer(reader.decompress(data[at : at + length]), np.uint8))
        at += length
    blocks = [np.stack(planes[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(planes), 4)]
    return np.concatenate([np.empty(0, "<u4"), *blocks])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write their ids to `path` in ascending order of the integer key.

    Each text ends with the end id, so a null or empty text has one id. Rows without a key come first;
    rows that share a key keep no particular order among themselves.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_texts, ids, docs, size = encoder(tokenizer).encode, [], [], 0

        def chunk() -> pd.DataFrame:
            data, lengths = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"file": [file], "chunk": [number], "doc_ids": [docs],
                                 "doc_tokens": [[len(x) // 4 for x in ids]], "n_tokens": [size // 4],
                                 "plane_bytes": [lengths], "planes": [data]})

        number, file = 0, None
        for batch in batches:
            file = int(batch["file"].iloc[0]) if len(batch) else file
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                for doc, found in zip(part["doc"], encode_texts(part["text"].tolist())):
                    ids.append(found)
                    docs.append(None if pd.isna(doc) else int(doc))
                    size += len(found)
                    if size >= _CHUNK_BYTES:
                        yield chunk()
                        ids, docs, size, number = [], [], 0, number + 1
        if ids:
            yield chunk()

    ordered = (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc").withColumn("file", F.spark_partition_id()))
    ordered.mapInPandas(encode, "file int, chunk int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
                                "plane_bytes array<long>, planes binary").write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids (little-endian 32-bit) with the number of ids in all documents before it."""
    chunks = spark.read.parquet(path)
    files = chunks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before_file = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before_file"))
    before = (chunks.select("file", "chunk", "n_tokens").withColumn(
        "before", F.sum("n_tokens").over(Window.partitionBy("file").orderBy("chunk")) - F.col("n_tokens"))
        .join(before_file, "file").select("file", "chunk", (F.col("before") + F.col("before_file")).alias("before")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_ids(row.planes, row.plane_bytes)
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({"doc_id": pd.array(list(row.doc_ids), "Int64"), "start": starts + row.before,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return chunks.join(before, ["file", "chunk"]).select("before", "doc_ids", "doc_tokens", "plane_bytes", "planes") \
        .mapInPandas(decode, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to chunk files, read them back, and describe what was read."""
    path = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
