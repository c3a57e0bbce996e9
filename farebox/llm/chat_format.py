"""Chat formatting by columnar byte assembly, with a loss mask over the assistant's texts.

Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control strings inside
roles and texts get a backslash after their first character, and so do ones that already
have backslashes there, which makes the step reversible for every text.

A batch of turns is assembled at once: the lengths of all markers, roles and texts give
cumulative offsets, and each column's bytes are scattered to their places in one
preallocated buffer, which becomes the Arrow column of formatted conversations.

Defined results: null roles and texts are empty; turns follow ``turn``, then role and
text; repeated rows are turns of their own; a null conversation id is a conversation; an
empty table gives no conversations.  A conversation of any length is one value and so is
put together by one task, a batch at a time beside the turns it already has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm.batches import text_parts, whole_groups

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates use as markers; none may appear in a formatted text by accident.
CONTROL_STRINGS = (TURN_START, TEXT_START, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
LEARNED_ROLE = "assistant"

_heads = "|".join(sorted({re.escape(s[0]) for s in CONTROL_STRINGS}))
_tails = "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS)
_plain = rf"({_heads})(\\*)({_tails})"
_escaped = re.compile(rf"({_heads})\\(\\*)({_tails})")
_turn = re.compile(re.escape(TURN_START) + "(.*?)" + re.escape(TEXT_START) + "(.*?)" + re.escape(TURN_END), re.DOTALL)


def escape(texts: pa.ChunkedArray) -> pa.ChunkedArray:
    """Texts in which no control string stands as such."""
    return pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), pattern=_plain, replacement=r"\1\\\2\3")


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _escaped.sub(r"\1\2\3", text)


def assemble(columns: list[pa.ChunkedArray | str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, each the values of its columns in a row, and where each value starts.

    A string stands for a column with the same value in every row.  The second result has
    one row of starts for each input row, and the end of everything as its last entry.
    """
    n = next(len(column) for column in columns if not isinstance(column, str))
    parts = [(np.frombuffer(c.encode(), np.uint8), None) if isinstance(c, str) else text_parts(c) for c in columns]
    lengths = np.stack([np.full(n, len(data)) if offsets is None else np.diff(offsets) for data, offsets in parts], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(starts[-1], np.uint8)
    for k, (data, offsets) in enumerate(parts):
        to = starts[k:-1:len(parts)]
        if offsets is None:
            out[to[:, None] + np.arange(len(data))] = data
        else:
            out[np.repeat(to - offsets[:-1], lengths[:, k]) + np.arange(len(data))] = data
    return out, starts


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of (``conv_id``, ``turn``, ``role``, ``text``) rows.

    ``formatted`` is the text and ``learned`` lists the byte ranges of the assistant's texts in it.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["conv_id"]):
            ids = table.column("conv_id").combine_chunks()
            codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            columns = [TURN_START, escape(table.column("role")), TEXT_START, escape(table.column("text")), TURN_END]
            data, starts = assemble(columns)
            width = len(columns)
            bounds = np.append(starts[first * width], starts[-1])
            formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
            learned = np.array([role == LEARNED_ROLE for role in table.column("role").to_pylist()])
            owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))[learned]
            begin, end = (starts[k:: width][: len(codes)][learned] - bounds[owner] for k in (3, 4))
            spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], names=["start", "end"])
            offsets = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(first)), formatted.cast(pa.string()) if len(data) < 2**31 else formatted, pa.ListArray.from_arrays(offsets, spans)],
                names=["conv_id", "formatted", "learned"])

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id {kind}, formatted string, learned array<struct<start:bigint,end:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in _turn.findall(formatted)]


def read_back(conversations: DataFrame) -> DataFrame:
    """Turns and learned texts of formatted conversations, parsed from the output, as counts and digests."""
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, learned in zip(batch.column("formatted"), batch.column("learned")):
                text = formatted.as_py()
                turns, data = read_turns(text), text.encode()
                mask = [unescape(data[span["start"] : span["end"]].decode()) for span in learned.as_py()]
                all_turns = hashlib.sha256()
                for role, said in turns:
                    all_turns.update(f"{role}\n{said}\n".encode())
                rows.append((len(turns), all_turns.hexdigest(), sum(map(len, mask)), hashlib.sha256("".join(mask).encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(column, k) for column, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *columns],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
