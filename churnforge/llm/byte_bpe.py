"""Byte-level BPE: texts to token ids and back to the very same bytes.

Long texts are cut into overlapping chunks that are split into pre-tokens side
by side.  In the overlap of two chunks both find the same pre-token boundaries
again, at the latest after white space, so the text is parted at the first one
that they share.  Its parts are encoded like short texts, each on its own, and
their ids are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.words import slices

#: How texts are split before bytes are merged, by vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that are decoded at once (a longer text is taken alone).
SLICE_TOKENS = 1 << 20


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The rank file ``name`` (base64 token and rank by line) of ``folder``, which TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _by_token(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_by_token(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> pa.Array:
    """The bytes of every token by its id."""
    by_id = {rank: token for token, rank in _by_token(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())


def _chunks(size: int, overlap: int):
    """Rows of long texts as rows of overlapping chunks, numbered from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row.pop("text")
                for k, start in enumerate(range(0, len(text), size)):
                    chunk = row | {"k": k, "text": text[start : start + size + overlap]}
                    yield pa.RecordBatch.from_pylist([chunk], pa.schema([*batch.schema, pa.field("k", pa.int32())]))

    return run


def _pre_tokenise(size: int, overlap: int):
    """Add the boundaries in a chunk's first and last ``overlap`` characters, counted from the chunk's start.

    Only boundaries before white space count: no pre-token goes on there,
    whatever came before the chunk and however it ends.
    """
    pattern = regex.compile(PATTERN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = [], []
            for text in batch.column("text").to_pylist():
                starts = (m.start() for m in pattern.finditer(text))
                safe = [s for s in starts if s and text[s] in " \t\n\r" and not text[s - 1].isspace()]
                first.append([s for s in safe if s < overlap])
                last.append([s - size for s in safe if s >= size])
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first, lists), pa.array(last, lists)], [*batch.schema.names, "first", "last"]
            )

    return run


def _stitch(size: int):
    """Gathered chunks of a text as parts that meet where the boundaries of two chunks agree.

    Chunks without a common boundary (one long word, say) stay in one part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [field for field in batch.schema if field.name != "chunks"]
            schema = pa.schema([*kept, pa.field("k", pa.int32()), pa.field("text", pa.string())])
            for row in batch.to_pylist():
                chunks, part, k, start = row.pop("chunks"), [], 0, 0
                for chunk, after in zip(chunks, [*chunks[1:], None]):
                    own = chunk["text"]
                    common = after and sorted(set(chunk["last"]) & set(after["first"]))
                    end = size + common[0] if common else (size if after else len(own))
                    part.append(own[start:end])
                    start = end - size
                    if common or not after:
                        yield pa.RecordBatch.from_pylist([row | {"k": k, "text": "".join(part)}], schema)
                        part, k = [], k + 1

    return run


def _encode(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for rows in slices(batch):
                ids = [encoding.encode_ordinary(text or "") for text in rows.column("text").to_pylist()]
                at = rows.schema.names.index("text")
                yield rows.set_column(at, "tokens", pa.array(ids, pa.list_(pa.int32())))

    return run


def encode_texts(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 11
) -> DataFrame:
    """(id, tokens) for every row of ``docs``: the ids of its whole text under ``ranks``, without special tokens.

    A null or empty text has no tokens.  Repeated rows and ids are answered row
    by row, and other columns are ignored.  Texts over ``chunk_chars`` are
    spread over tasks; a text must fit into a task's memory, as it must fit
    into a row.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = source.filter(~is_long).mapInArrow(_encode(ranks), f"id {kind}, tokens array<int>")

    # A long text is told by its id and a digest; rows that are equal in both are encoded once and counted.
    same = ["id", "digest"]
    texts = source.filter(is_long).withColumn("digest", F.sha2("text", 256))
    texts = texts.groupBy(*same).agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    base = f"id {kind}, digest string, copies long"
    chunks = texts.mapInArrow(_chunks(chunk_chars, overlap_chars), f"{base}, text string, k int").repartition(*same, "k")
    marked = chunks.mapInArrow(_pre_tokenise(chunk_chars, overlap_chars), f"{base}, text string, k int, first array<int>, last array<int>")
    gathered = marked.groupBy(*same, "copies").agg(F.array_sort(F.collect_list(F.struct("k", "text", "first", "last"))).alias("chunks"))
    parts = gathered.mapInArrow(_stitch(chunk_chars), f"{base}, k int, text string").repartition(*same, "k")
    encoded = parts.mapInArrow(_encode(ranks), f"{base}, k int, tokens array<int>")
    joined = encoded.groupBy(*same, "copies").agg(F.array_sort(F.collect_list(F.struct("k", "tokens"))).alias("parts"))
    long = joined.select("id", F.flatten("parts.tokens").alias("tokens"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return short.union(long.select("id", "tokens"))


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (id, tokens) with ``decoded``: the bytes of all tokens, one after the other.

    Null tokens decode to null.  An id outside the vocabulary is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokens(ranks)
        for batch in batches:
            lengths = batch.column("tokens").value_lengths().fill_null(0).to_numpy()
            ends, row = np.cumsum(lengths), 0
            while row < batch.num_rows:
                done = ends[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(ends, done + SLICE_TOKENS, side="right")))
                rows, row = batch.slice(row, stop - row), stop
                lists = rows.column("tokens")
                pieces = known.take(lists.flatten())
                if pieces.null_count:
                    raise ValueError("token ids outside the vocabulary")
                # The pieces stand one after the other in their buffer: a text is a run of it.
                offsets = np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1]
                bounds = offsets[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])]
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)), pieces.buffers()[2]])
                whole = pa.compute.if_else(lists.is_valid(), texts, pa.scalar(None, pa.binary()))
                yield pa.RecordBatch.from_arrays([*rows.columns, whole], [*rows.schema.names, "decoded"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "tokens").mapInArrow(run, f"id {kind}, tokens array<int>, decoded binary")
