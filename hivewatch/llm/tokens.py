"""Fast tokenisation of Arrow text columns with a byte-level BPE vocabulary, used inside tasks."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from hivewatch.llm.hashing import SPACE, text_bytes, word_spans

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
_COLUMN_BYTES = 4 << 20     # text tokenised at a time


def vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder``, or else in that named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="ascii")


class Encoder:
    """Token ids of whole columns of texts.

    No token reaches across the space before a word, so each distinct stretch between spaces is
    tokenised once per column and its ids are copied to wherever it stands.
    """

    def __init__(self, ranks: str):
        import tiktoken
        from tiktoken_ext.openai_public import r50k_pat_str
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=r50k_pat_str, mergeable_ranks=table,
                                      special_tokens={END_OF_TEXT: len(table)})
        self._spaced = np.zeros(len(table) + 1, bool)
        self._spaced[[rank for token, rank in table.items() if token[:1] == b" "]] = True

    def _ids(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for null."""
        data, starts = text_bytes(texts)
        result, at = [], 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(starts, starts[at] + _COLUMN_BYTES, "right")) - 1)
            result += self._encode_some(data, starts[at:stop + 1])
            at = stop
        return result

    def _encode_some(self, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        hashes, begins, ends, first = word_spans(data, starts, separators=SPACE)
        _, one, of = np.unique(hashes, return_index=True, return_inverse=True)
        whole = data[starts[0]:starts[-1]].tobytes()
        begins, ends = begins - starts[0], ends - starts[0]
        distinct = b" ".join([b"", *[whole[a:b] for a, b in zip(begins[one].tolist(), ends[one].tolist())]])
        # In this list every stretch begins with a space, and no other token does.
        ids = self._ids(distinct.decode()) if len(one) else np.zeros(0, np.uint32)
        heads = np.flatnonzero(self._spaced[ids])
        if len(heads) != len(one):      # the vocabulary has tokens with inner spaces
            return [self._ids(whole[a:b].decode()) for a, b in zip(starts[:-1] - starts[0], starts[1:] - starts[0])]
        lengths = np.diff(np.r_[heads, len(ids)])
        # What stands before a text's first space has no space of its own.
        filled = np.flatnonzero(np.diff(first))
        leading = [self._ids(whole[a:b].decode()) for a, b in zip(
            begins[first[filled]].tolist(), ends[first[filled]].tolist())]
        of[first[filled]] = len(heads) + np.arange(len(filled))
        heads = np.r_[heads, len(ids) + np.cumsum([0, *map(len, leading)])[:-1]].astype(np.int64)
        lengths = np.r_[lengths, np.array([*map(len, leading)], np.int64)].astype(np.int64)
        ids = np.concatenate([ids, *leading])
        ends_at = np.r_[0, np.cumsum(lengths[of])]
        every = ids[np.repeat(heads[of] - ends_at[:-1], lengths[of]) + np.arange(ends_at[-1])]
        bounds = ends_at[first]
        result = []
        for i, (a, b) in enumerate(zip((starts[:-1] - starts[0]).tolist(), (starts[1:] - starts[0]).tolist())):
            text = whole[a:b]
            # Spaces in a row or at an end may share a token.
            loose = b"  " in text or text[:1] == b" " or text[-1:] == b" "
            result.append(self._ids(text.decode()) if loose else every[bounds[i]:bounds[i + 1]])
        return result


_encoders: dict[int, Encoder] = {}


def encoder(ranks: str) -> Encoder:
    """This Python worker's encoder for a vocabulary."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks)
    return _encoders[key]
