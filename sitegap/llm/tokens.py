"""Tokenizers from public vocabulary files, in the form that tasks carry with them.

Files are read once, where the job is planned; tasks get their content and need no copy of them.
"""

from __future__ import annotations

import json
import os

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: Where byte-level vocabularies of this family split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE.  With ``specials``, the names of special tokens in a text become those tokens."""

    def __init__(self, content: bytes, specials: bool = False):
        data, symbols = json.loads(content), _byte_symbols()
        named = {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in named}
        self.specials, self.size = set(named) if specials else set(), max([*ranks.values(), *named.values()]) + 1
        self.bytes = [b""] * self.size
        for token, i in [*ranks.items(), *((name.encode(), i) for name, i in named.items())]:
            self.bytes[i] = token
        self._encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=named)
        self._content = content

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special=self.specials, disallowed_special=())
        except ValueError:  # its splitter gives up on runs of about a million spaces; the slower library does not
            other = Tokenizer.from_str(self._content.decode())
            other.encode_special_tokens = not self.specials
            return np.array(other.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokenizer:
    """SentencePiece; the names of control tokens in a text are plain text."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self._model.id_to_piece, range(self.size)))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)
