"""Count the tokens of texts without tokenizing every text.

A byte-level BPE tokenizer never merges across the start of a word that one
space sets apart, so a text falls into units, such as " house" with its leading
space, whose token counts add up. Each distinct unit of the corpus is
tokenized once, by the tokenizer's own library; documents then only need the
number of times that they hold each unit. No token ids are kept.

Units that are frequent in the corpus are looked up where the text is read.
The others meet their counts in a join, in which no unit is frequent.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.llm.staging import saved
from glasshouse.llm.words import slices

#: Most units that are looked up in every task, and their greatest length in
#: bytes: at most 16 MB together.
FREQUENT = 262_144
FREQUENT_BYTES = 64
#: Bytes of text whose units are looked up at once.
TEXT_BYTES = 8 << 20
#: Entries and bytes of unit counts that a task gathers before it sends them on.
HELD_ENTRIES = 500_000
HELD_BYTES = 32 << 20

#: White space of one byte: tab to carriage return, four separators, space.
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: The last two bytes of every other white space character in UTF-8.
_WHITE_ENDS = np.isin(np.arange(1 << 16), [0xC285, 0xC2A0, 0x9A80, 0xA08E, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Marks that always end a word. Special tokens may not hold them.
MARKS = ".,;:!?)"
_MARK = np.isin(np.arange(256), list(MARKS.encode()))


def load_bpe(path: str) -> str:
    """The content of a byte-level BPE tokenizer's JSON file.

    Raises ValueError for tokenizers whose counts don't add up over units:
    those that change texts first, split them in another way, add a leading
    space or have special tokens that hold white space or one of ``MARKS``.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    kind = json.loads(content)
    split = kind.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = kind.get("added_tokens") or []
    if not plain or kind.get("normalizer") or any(
            t.get("lstrip") or t.get("rstrip") or t.get("single_word") or any(c.isspace() or c in MARKS for c in t["content"]) for t in added):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return content


def _units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts, in order, and the text that each belongs to.

    A unit starts at each text's start, at each space and before and after each
    line feed that stands alone between two characters, and at a mark that
    follows an ASCII letter.
    """
    texts = pc.fill_null(texts, "")
    raw = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[raw[0]: raw[-1]] if body is not None else np.zeros(0, np.uint8)
    first = raw - raw[0]
    if not len(data):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    padded = np.concatenate((np.full(2, 32, np.uint8), data, np.full(3, 32, np.uint8)))
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[~(_WHITE[padded[at + 1]] | _WHITE[padded[at + 3]])]
    # Other white space, of two bytes or three, before or after.
    wide = np.flatnonzero((padded[at + 1] >= 128) | (padded[at + 3] >= 128))
    near = at[wide]
    unsure = np.zeros(len(near), bool)
    before, after = padded[near + 1], padded[near + 3]
    for step, there in ((0, before >= 128), (3, (after >= 192) & (after < 224)), (4, after >= 224)):
        unsure |= there & _WHITE_ENDS[padded[near + step].astype(np.int64) * 256 + padded[near + step + 1]]
    at = np.delete(at, wide[unsure])
    start = np.zeros(len(data) + 1, bool)
    # The same text has the same units, whichever text comes next.
    start[first] = True
    at = at[~(start[at] | start[at + 1])]
    start[1:-1] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    start[at] = True
    start[at[data[at] == 10] + 1] = True
    start = np.flatnonzero(start)
    units = pa.StringArray.from_buffers(len(start) - 1, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(data))
    return units, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, first)))


def _unit_counts(docs: DataFrame, tokenizer) -> DataFrame:
    """Every distinct unit of the corpus with its occurrences and tokens."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, size = [], 0, 0
        for batch in batches:
            for _, texts in slices(batch.column(0), TEXT_BYTES):
                units = _units(texts)[0].value_counts()
                held.append(pa.table([units.field(0), units.field(1)], ["unit", "n"]))
                entries, size = entries + len(units), size + held[-1].nbytes
                if entries > HELD_ENTRIES or size > HELD_BYTES:
                    yield from summed(held)
                    held, entries, size = [], 0, 0
        if held:
            yield from summed(held)

    def summed(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        counts = pa.concat_tables(held).group_by("unit").aggregate([("n", "sum")])
        yield from counts.rename_columns(["unit", "n"]).select(["unit", "n"]).to_batches(10_000)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer.value)
        for batch in batches:
            found = model.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            tokens = pa.array([len(x) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["unit", "n", "tokens"])

    counts = docs.select("text").mapInArrow(gather, "unit string, n bigint").groupBy("unit").agg(F.sum("n").alias("n"))
    return saved(counts.mapInArrow(tokenize, "unit string, n bigint, tokens bigint"), "units")


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (of UTF-8) and ``n_tokens`` to every row of ``docs``.

    ``tokenizer_path`` names the JSON file of a byte-level BPE tokenizer; the
    driver reads it. Tokens are those that its library gives for the whole
    text, without added ones; special tokens' strings inside texts count as
    such tokens. Null and empty texts have none. ``keep`` names the columns to
    return, all by default; a kept column named like a new one is replaced.
    Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    added = ("n_bytes", "n_tokens")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    units = _unit_counts(texts, spark.sparkContext.broadcast(load_bpe(tokenizer_path)))
    top = units.where(F.octet_length("unit") <= FREQUENT_BYTES).orderBy(F.desc("n"), "unit").limit(FREQUENT)
    top = top.select("unit", "tokens").toArrow().combine_chunks()
    frequent = spark.sparkContext.broadcast(tuple(pa.array(top.column(c).to_pylist(), kind) for c, kind in (("unit", pa.string()), ("tokens", pa.int64()))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tokens = frequent.value
        tokens = np.append(tokens.to_numpy(), 0)
        for batch in batches:
            for low, part in slices(batch.column(1), TEXT_BYTES):
                units, owner = _units(part)
                coded = units.dictionary_encode()
                codes = coded.indices.to_numpy()
                place = pc.fill_null(pc.index_in(coded.dictionary, value_set=names), len(names)).to_numpy()[codes]
                known = np.bincount(owner, weights=tokens[place], minlength=len(part)).astype(np.int64)
                # How often each text holds each of the other units.
                rare = place == len(names)
                pair, times = np.unique(owner[rare] * len(coded.dictionary) + codes[rare], return_counts=True)
                holder, code = np.divmod(pair, max(1, len(coded.dictionary)))
                others = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(holder, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([coded.dictionary.take(pa.array(code)), pa.array(times)], ["unit", "times"]))
                size = pc.fill_null(pc.binary_length(part), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(part)), size, pa.array(known), others], ["kept", "n_bytes", "known", "others"])

    packed = docs.select(
        F.struct(F.monotonically_increasing_id().alias("_row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("kept"),
        F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = f"kept {packed.schema['kept'].dataType.simpleString()}, n_bytes bigint, known bigint, others array<struct<unit: string, times: bigint>>"
    read = saved(packed.mapInArrow(look_up, schema), "token-counts")
    rest = (read.select(F.col("kept._row").alias("_row"), F.explode("others").alias("o")).select("_row", "o.*")
            .join(units.select("unit", "tokens"), "unit")
            .groupBy("_row").agg(F.sum(F.col("times") * F.col("tokens")).alias("_more")))
    return (read.select(F.col("kept._row").alias("_row"), "kept", "n_bytes", "known").join(rest, "_row", "left")
            .select(*[F.col(f"kept.c{i}").alias(c) for i, c in enumerate(kept)], "n_bytes",
                    (F.col("known") + F.coalesce("_more", F.lit(0))).alias("n_tokens")))
