"""Exact token ids of whole texts for tokenizers whose words end at white space.

The tokenizer's file lower-cases, drops white space and marks word ends.  Texts
are normalised and cut into words by Arrow's string functions, distinct words
are encoded once (``memo``) by array merging (``merging``), and a text's ids are
those of its words laid end to end.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from obsflow.llm.memo import Memo
from obsflow.llm.merging import Merger, merge_pieces

# White space beyond ASCII, and what stands by itself between runs of letters.
WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
NOT_LETTERS = r"('s|'t|'re|'ve|'m|'ll|'d|\pN|[^\t-\r \pL\pN]+)"
# A letter that becomes two when lower-cased; texts with it or a special token take a slower way.
UNUSUAL = r"<\||İ"


class WordTokenizer:
    """Encodes and decodes texts as the tokenizer file ``spec`` (its JSON) says."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        self.merger = Merger(spec)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.memo = Memo(self.encode_chunks)
        by_id = {i: t for t, i in [*self.merger.vocab.items(), *self.special.items()]}
        self.tokens = np.array([by_id.get(i, "") for i in range(max(by_id) + 1)], object)

    def _spaced(self, text: str) -> str:
        """The words and special tokens of one text with a space between them."""
        words: list[str] = []
        for part in self.cut.split(text):
            # Capital sigma is replaced first, as lower() looks at its neighbours and the tokenizer doesn't.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += [part] if part in self.special else self.pattern.findall(plain)
        return " ".join(words)

    def _merge(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words or special tokens, end to end, and their offsets."""
        ids, offsets = self.merger.merge(words)
        for text, token in self.special.items():
            at = pc.index(words, text).as_py()
            if at >= 0:
                a, b = offsets[at], offsets[at + 1]
                ids = np.concatenate([ids[:a], np.array([token], np.int32), ids[b:]])
                offsets = np.concatenate([offsets[: at + 1], offsets[at + 1 :] - (b - a) + 1])
        return ids, offsets

    def encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings that ``chunks`` made, end to end, and their offsets."""
        special = pc.is_in(chunks, value_set=pa.array(list(self.special)))
        spaced = pc.replace_substring_regex(chunks, NOT_LETTERS, r" \1 ")
        return merge_pieces(self._merge, pc.ascii_split_whitespace(pc.if_else(special, chunks, spaced)))

    def chunks(self, texts: pa.StringArray) -> pa.ListArray:
        """Every text lower-cased and cut at white space; null has no chunks."""
        texts = pc.fill_null(texts, "").cast(pa.string())
        plain = pc.utf8_lower(pc.replace_substring_regex(texts, WIDE_SPACE, " "))
        composed = [unicodedata.is_normalized("NFC", t) for t in texts.to_pylist()]
        unusual = pc.or_(pc.match_substring_regex(texts, UNUSUAL), pc.invert(pa.array(composed, pa.bool_())))
        if pc.any(unusual).as_py():
            spaced = [self._spaced(t) for t in texts.filter(unusual).to_pylist()]
            plain = pc.replace_with_mask(plain, unusual, pa.array(spaced, pa.string()))
        return pc.ascii_split_whitespace(plain)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text (null: none), end to end, and the texts' offsets."""
        chunks = self.chunks(texts)
        ids, at = self.memo.take(chunks.flatten())
        starts = chunks.offsets.to_numpy()
        return ids, at[starts - starts[0]]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with one space between them, special ones included."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(spec)
