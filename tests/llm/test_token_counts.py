"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from glasshouse.llm import token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizers")

PIECES = [*"aabZ  \n\t\r.,'!?)(12é中 　 \x85\x1c\x0b᠎한²\x00", "<|endoftext|>", "<|", "'ll", "  ", "\n\n", "\r\n", "😀", " word", "x" * 300]


def tokens(texts: list[str]) -> list[int]:
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("frequent", [0, token_counts.FREQUENT])
def test_counts_equal_those_of_whole_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(600)] + ["", "same text", "same text", "long " * 60_000]
    rows = [(i // 2, t, "own") for i, t in enumerate(texts)] + [(None, None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(5)
    found = token_counts.count_tokens(docs, PATH)
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    want = [(i, t, len((t or "").encode()), n) for (i, t, _), n in zip(rows, tokens([t or "" for _, t, _ in rows]))]
    key = lambda r: (r[0] is None, r[0], r[1] or "")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)


def test_units_depend_on_their_text_alone():
    rng = random.Random(3)
    for _ in range(2000):
        texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 6))) for _ in range(5)]
        units, owner = token_counts._units(pa.array(texts))
        for i, text in enumerate(texts):
            own = [u for u, o in zip(units.to_pylist(), owner) if o == i]
            assert own == token_counts._units(pa.array([text]))[0].to_pylist() and "".join(own) == text


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, PATH).collect() == []


def test_other_tokenizers_are_refused(tmp_path):
    with open(PATH, encoding="utf-8") as file:
        kind = json.load(file)
    kind["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(kind))
    with pytest.raises(ValueError):
        token_counts.load_bpe(str(path))
