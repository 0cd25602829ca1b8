"""Token counts that follow edits.

A document's text is held as leaves of about a thousand characters, each
ending before white space that follows a word: there the tokenizer starts
anew, whatever stands on either side.  A binary tree over the leaves holds
sums of tokens.  After an edit only the leaves it touches are encoded again,
up to a boundary with unchanged characters on both sides, and only the sums
above them change.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

LEAF_CHARS = 1_000
#: Splits a text into words, numbers, punctuation and white space before tokens are merged.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose merge ranks are in ``rank_file``."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


@dataclass
class TokenTree:
    """Leaf lengths in characters, and sums of tokens: ``sums[1]`` is the root, ``sums[size + i]`` leaf ``i``."""

    lengths: list[int]
    sums: list[int]

    @classmethod
    def of(cls, lengths: list[int], counts: list[int]) -> TokenTree:
        size = 1 << max(0, len(lengths) - 1).bit_length()
        sums = [0] * size + counts + [0] * (size - len(counts))
        for node in range(size - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(lengths, sums)

    @property
    def tokens(self) -> int:
        return self.sums[1]

    def set_leaf(self, leaf: int, length: int, tokens: int) -> None:
        self.lengths[leaf] = length
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while node and change:
            self.sums[node] += change
            node //= 2


def leaf_texts(text: str) -> Iterator[str]:
    """``text`` cut at the first boundary after every ``LEAF_CHARS`` characters."""
    start = 0
    while start < len(text):
        match = _BOUNDARY.search(text, start + LEAF_CHARS)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def build_tree(text: str, tokenizer: tiktoken.Encoding) -> TokenTree:
    leaves = list(leaf_texts(text))
    return TokenTree.of([len(leaf) for leaf in leaves] or [0], [len(tokenizer.encode_ordinary(leaf)) for leaf in leaves] or [0])


def edit_tree(
    tree: TokenTree, text: str, at: int, removed: int, inserted: str, tokenizer: tiktoken.Encoding
) -> tuple[TokenTree, str, int]:
    """Replace ``removed`` characters at ``at`` by ``inserted``; returns tree, text and how many characters were encoded."""
    at = min(max(at, 0), len(text))
    removed = min(max(removed, 0), len(text) - at)
    edited = text[:at] + inserted + text[at + removed :]
    # A leaf is touched unless both characters at its inner boundary lie outside the edit.
    first, start, leaf_end = 0, 0, 0
    for first, length in enumerate(tree.lengths):
        leaf_end = start + length
        if leaf_end >= at:
            break
        start = leaf_end
    last = first
    while last + 1 < len(tree.lengths) and leaf_end <= at + removed:
        last += 1
        leaf_end += tree.lengths[last]
    fresh = edited[start : leaf_end + len(inserted) - removed]
    if len(fresh) > 8 * LEAF_CHARS:  # too much for one leaf: new leaves here, the counts of all others stay
        size = len(tree.sums) // 2
        leaves = list(leaf_texts(fresh))
        counts = tree.sums[size : size + len(tree.lengths)]
        tree = TokenTree.of(
            [*tree.lengths[:first], *map(len, leaves), *tree.lengths[last + 1 :]],
            [*counts[:first], *(len(tokenizer.encode_ordinary(leaf)) for leaf in leaves), *counts[last + 1 :]])
    else:
        tree.set_leaf(first, len(fresh), len(tokenizer.encode_ordinary(fresh)))
        for leaf in range(first + 1, last + 1):
            tree.set_leaf(leaf, 0, 0)
    return tree, edited, len(fresh)


def _index(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = encoding(rank_file)
    for batch in batches:
        trees = [build_tree(text.as_py() or "", tokenizer) for text in batch.column("text")]
        yield pa.record_batch(
            [*batch.columns, pa.array([tree.lengths for tree in trees], pa.list_(pa.int32())),
             pa.array([tree.sums for tree in trees], pa.list_(pa.int64()))],
            [*batch.schema.names, "leaf_chars", "token_sums"])


def _edit(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    tokenizer = encoding(rank_file)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            tree, text, encoded = TokenTree(row["leaf_chars"], row["token_sums"]), row["text"] or "", 0
            for edit in row["edits"] or []:
                tree, text, chars = edit_tree(
                    tree, text, edit["at"], edit["removed"], edit["inserted"] or "", tokenizer)
                encoded += chars
            rows.append({"id": row["id"], "text": text, "leaf_chars": tree.lengths, "token_sums": tree.sums,
                         "n_tokens": tree.tokens, "encoded_chars": encoded})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("id", batch.schema.field("id").type), ("text", pa.string()), ("leaf_chars", pa.list_(pa.int32())),
                ("token_sums", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("encoded_chars", pa.int64())]))


def index_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token trees of documents ``id, text`` and any further columns: adds ``leaf_chars`` and ``token_sums``.

    The document's token count is ``token_sums[1]``.  Null and empty texts
    have no tokens.  ``rank_file`` must be readable on every executor.
    """
    columns = docs.drop("leaf_chars", "token_sums")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    return columns.mapInArrow(
        lambda batches: _index(batches, rank_file), f"{schema}, leaf_chars array<int>, token_sums array<long>")


def apply_edits(indexed: DataFrame, rank_file: str) -> DataFrame:
    """Indexed documents after their ``edits``, with trees kept up to date.

    ``edits`` is an array of ``at, removed, inserted``, applied in order;
    places beyond the text's end mean its end, and null or no edits leave the
    document as it is.  Returns ``id, text, leaf_chars, token_sums``, ready
    for more edits, ``n_tokens`` and ``encoded_chars``, the characters that
    had to be encoded again.
    """
    kind = indexed.schema["id"].dataType.simpleString()
    return indexed.select("id", "text", "leaf_chars", "token_sums", F.col("edits").cast(
        "array<struct<at: int, removed: int, inserted: string>>").alias("edits")).mapInArrow(
        lambda batches: _edit(batches, rank_file),
        f"id {kind}, text string, leaf_chars array<int>, token_sums array<long>, n_tokens long, encoded_chars long")
