"""Chat formatting with loss masks aligned to token offsets.

A conversation is rendered as one string and encoded once, with the character offset
of every token.  The loss mask comes from intersecting the sorted spans of assistant
texts with the sorted token spans by binary search.

Template of a turn: ``<|turn|>role<|text|>text``; ``<|end|>`` closes the conversation.
The three control strings are special tokens added after the tokenizer's own
vocabulary, so no token crosses the border of a text.  Inside roles and texts, ``<|``
is written ``<\\|`` (and ``<\\|`` gets one more backslash), which undoes exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LOSS_ROLE = "assistant"
FORMATTED = ("conv_id long, formatted string, input_ids array<int>, token_start array<int>, token_end array<int>, "
             "loss_mask array<boolean>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the sorted character spans of the assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LOSS_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body)
        parts += [head, body]
    return "".join([*parts, END]), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    turns = formatted.removesuffix(END).split(TURN)[1:]
    return [tuple(map(unescape, turn.split(TEXT, 1))) for turn in turns]


@functools.cache
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def loss_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span; both are sorted, so each span is one range of tokens."""
    mask = np.zeros(len(starts), bool)
    for first, last in spans:
        mask[np.searchsorted(ends, first, "right"):np.searchsorted(starts, last, "left")] = True
    return mask


def _conversations(batches, most_chars: int = 1 << 20) -> Iterator[list[tuple[int, list[tuple[str, str]]]]]:
    """Sorted rows of (conv_id, turn, role, text) as groups of whole conversations."""
    done, size, now, turns = [], 0, None, []
    for batch in batches:
        conv, _, roles, texts = (c.to_pylist() for c in batch.columns)
        for key, role, text in zip(conv, roles, texts):
            if turns and key != now:
                done.append((now, turns))
                turns = []
                if size > most_chars:
                    yield done
                    done, size = [], 0
            now, size = key, size + len(text or "")
            turns.append((role or "", text or ""))
    if turns:
        done.append((now, turns))
    if done:
        yield done


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each conversation: the formatted string, token ids, offsets and loss mask.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn, then by
    role and text where turns tie; repeated rows stay repeated turns.  A null role or
    text is empty.  Only assistant texts carry loss.
    """
    def run(batches):
        tokenizer = load_tokenizer(tokenizer_path)
        for group in _conversations(batches):
            rows = []
            for key, conversation in group:
                formatted, spans = render(conversation)
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                rows.append((key, formatted, encoded.ids, starts, ends, loss_tokens(starts, ends, spans)))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                     pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)],
                                             names=["conv_id", "formatted", "input_ids", "token_start", "token_end",
                                                    "loss_mask"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        F.col("text").cast("string"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, FORMATTED))


def loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text under the loss mask, in order, without anything between."""
    first, last = np.asarray(starts)[mask], np.asarray(ends)[mask]
    # tokens that share a character (parts of one code point) overlap; join what touches
    cut = np.flatnonzero(first[1:] > np.maximum.accumulate(last)[:-1]) + 1 if len(first) else []
    return "".join(unescape(formatted[a[0]:b.max()]) for a, b in zip(np.split(first, cut), np.split(last, cut)) if len(a))
