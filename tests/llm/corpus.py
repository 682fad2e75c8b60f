"""Synthetic texts and helpers for the corpus tests."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow.dataset as ds
from tokenizers import Tokenizer

from tallyhouse.llm.queries import BYTE_VOCABULARY
from tallyhouse.llm.words import tokenizer_file

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": "ka ri to mu sen na po li ve sha".split(),
    "bb": "ost ür ein bach ung schw eit zw ä ck".split(),
    "cc": "да ро ми ну ще ва ли ко ст я".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces \n\n and more   ",
    "It's 12,345.6 o'clock; we'll see you   later 　",
    "ÀÉÎ İstanbul ß 日本語のテキスト 😀👩‍👩‍👧 �﻿",
    "\x00control\x01 \x1c\x85 bytes\x7f",
    "<s> </s> <unk>  <|endoftext|> <0x41>\n <|endoftext|>",
    "▁marks ▁▁ of spaces▁",
    "12 34 !? 56",
    "a" * 5000,
    " " * 100,
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without Spark."""
    arrow_table = ds.dataset(Path(data_dir, f"{table}.parquet")).to_table(list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def documents(data_dir: str) -> list[tuple[int | None, str]]:
    """Return each document's ID and text, replacing null text with an empty string."""
    return [
        (doc_id, text or "")
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]


def library_ids(text: str) -> list[int]:
    """Return reference token IDs for the full text from the ``tokenizers`` library."""
    return _tokenizer().encode(text, add_special_tokens=False).ids


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
