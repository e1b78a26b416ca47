"""Pack tokenised documents into fixed windows: concatenate and cut.

The first pass tokenises each partition and notes where each document starts
among the partition's tokens. Totals per partition, summed up, give every
partition its place in one endless line of tokens. The second pass cuts the
line into windows of the sequence length; a document that crosses a window's
edge leaves a piece on either side. Only the very last window can need padding,
and tokens are never shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.common import slices, table
from lendwatch.session import cut

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Special tokens of the vocabulary; written in a text, they are single ids too.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: White space of the split pattern. Runs from this length on would exhaust its matcher, so they are merged as one piece.
LONG_GAP = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
#: Bytes of ids after which a task passes its pieces on, so that it never holds a second copy of a whole batch.
PASSED_ON = 1_000_000
PIECE_SCHEMA = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids, whatever the length of its white-space runs."""
    if len(text) < 100_000 or not LONG_GAP.search(text):
        return encoder.encode(text, allowed_special="all")
    ids: list[int] = []
    special = "|".join(map(re.escape, SPECIAL_TOKENS))
    for part in re.split(f"({special})", text):
        if part in SPECIAL_TOKENS:
            ids.append(SPECIAL_TOKENS[part])
            continue
        at = 0
        for gap in LONG_GAP.finditer(part):
            # The last character of a gap belongs to what follows it.
            end = gap.end() if gap.end() == len(part) else gap.end() - 1
            ids += encoder.encode_ordinary(part[at : gap.start()])
            ids += encoder._encode_single_piece(part[gap.start() : end])
            at = end
        ids += encoder.encode_ordinary(part[at:])
    return ids


def token_line(docs: DataFrame, ranks_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, part, at, ids): each row's token ids and their place among the tokens of its partition."""
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, at = _encoder(ranks.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slices(batch["text"].array, 1_000_000):
                ids = [np.array([*token_ids(encoder, t or ""), end_id], dtype="<u4") for t in batch["text"].array[a:b]]
                ends = at + np.cumsum([len(x) for x in ids])
                starts = np.concatenate([[at], ends[:-1]])
                at = int(ends[-1])
                yield pd.DataFrame({"id": batch["id"].array[a:b], "part": part, "at": starts, "ids": [x.tobytes() for x in ids]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(tokenise, f"id {kind}, part int, at long, ids binary")


def pack_documents(
    docs: DataFrame, ranks_path: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all rows: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit values.
    A null or empty text is the end id alone. Repeated rows are packed one by
    one. A special token written in a text becomes its single id. An empty table
    gives no pieces. Other input columns are ignored.
    """
    line = cut(token_line(docs, ranks_path, end_id, id_col, text_col))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy("part").agg(F.max(F.col("at") + F.octet_length("ids") / 4).cast("long").alias("n"))
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]
        for batch in batches:
            out, size = [], 0
            for doc, at, ids in zip(batch["id"], batch["at"], batch["ids"], strict=True):
                n, start = len(ids) // 4, 0
                while start < n:
                    sequence, offset = divmod(at + start, window)
                    length = min(n - start, window - offset)
                    piece = ids[4 * start : 4 * (start + length)]
                    out.append((doc, start, length, zlib.crc32(piece), n, sequence, offset, piece))
                    start, size = start + length, size + len(piece)
                    if size >= PASSED_ON:
                        yield pd.DataFrame(out, columns=columns)
                        out, size = [], 0
            yield pd.DataFrame(out, columns=columns)

    # One row for each partition of the first pass: 16 bytes for every 100 MB of text or so.
    placed = line.join(F.broadcast(bases), "part").select("id", (F.col("base") + F.col("at")).alias("at"), "ids")
    kind = docs.schema[id_col].dataType.simpleString()
    return placed.mapInPandas(cut_up, f"id {kind}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)


def packed_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(sequence_id, ids, doc_ids): whole windows, put together from their pieces (a window's length of them at most)."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids", F.col(id_col).alias("doc"))))
    joined = F.aggregate("p", F.lit(b""), lambda line, piece: F.concat(line, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select("sequence_id", joined.alias("ids"), F.col("p.doc").alias("doc_ids"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2,048."""
    return pack_documents(table(spark, data_dir, "documents"), default_ranks()).drop("ids")
