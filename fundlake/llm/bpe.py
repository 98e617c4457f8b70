"""BPE encoding and decoding by a trie over distinct words.

A word's BPE encoding is a chain in which every token is fixed by the prefix it
ends: exactly one vocabulary token can end a prefix such that it and the last
token of the prefix before it stay apart when merged in order. So new words go
into a trie, and a depth-first walk hands each node the last token of its
prefix; prefixes that words share are encoded once. Splitting into words
(normalization, pre-tokenization, special tokens) follows the tokenizer file.

Supported are tokenizer files with NFC, white-space and lower-case
normalization, byte-level characters and an end-of-word suffix.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import unused_name, whole_text

# Words (and twice as many token pairs) are remembered up to this many per Python worker; then the memory starts anew.
REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 64
NEVER = 1 << 60


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    table = {b: chr(b) for b in own}
    return table | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in table)}


class TrieEncoder:
    """Encodes and decodes whole texts with one tokenizer file."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.pieces = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.pieces |= {i: t for t, i in self.special.items()}
        # Tokens inside a word and at its end, and by their last characters the lengths that such tokens have.
        inner = {t: i for t, i in self.vocab.items() if not t.endswith(self.suffix)}
        final = {t.removesuffix(self.suffix): i for t, i in self.vocab.items() if t.endswith(self.suffix)}
        self.inner, self.final = (inner, self._lengths(inner)), (final, self._lengths(final))
        self.bytes = _byte_characters()
        split = next(p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        # Unicode white space, spelled out: the two regular-expression engines differ on control characters.
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", r"[^\p{White_Space}"))
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # A merge: the ids of both sides -> (rank, id of the result); and how each token came about.
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocab[a], self.vocab[b]
            self.merges.setdefault(pair, rank)
            self.made.setdefault(self.vocab[a + b], (rank, *pair))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        # Encodings of remembered words: ids as bytes.
        self.ids: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a token (1: left, 2: right) over time, with the rank of the merge that ends each."""
        if (out := self.edges.get((token, side))) is None:
            out = self.edges[token, side] = [(token, NEVER)]
            while (piece := out[-1][0]) in self.made:
                out.append((self.made[piece][side], self.made[piece][0]))
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens remain as they are when all merges run in order."""
        if (known := self.apart.get((left, right))) is None:
            known, merges, rights = True, self.merges, self._edge(right, 1)
            for u, u_until in self._edge(left, 2):
                for v, v_until in rights:
                    # Of two equal merges that share a piece the left one runs first.
                    if (rank := merges.get((u, v), NEVER)) < u_until and rank <= v_until and rank < NEVER:
                        known = False
            if len(self.apart) > 2 * REMEMBERED_WORDS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    @staticmethod
    def _lengths(tokens: dict[str, int]) -> dict[str, list[int]]:
        """The lengths of the tokens with each ending of three characters (all of a shorter one), longest first."""
        found: dict[str, set[int]] = {}
        for token in tokens:
            found.setdefault(token[-3:], set()).add(len(token))
        return {ending: sorted(sizes, reverse=True) for ending, sizes in found.items()}

    def _last_token(self, word: str, at: int, lasts: list[int], tokens: tuple[dict[str, int], dict[str, list[int]]]) -> int:
        """The one of ``tokens`` that ends the word's first ``at`` characters."""
        ids, lengths = tokens
        for width in (3, 2, 1):
            if width <= at:
                for size in lengths.get(word[at - width : at], ()):
                    if size <= at and (token := ids.get(word[at - size : at])) is not None:
                        if size == at or self.stay_apart(lasts[at - size], token):
                            return token
        raise ValueError(f"no token ends {word[:at]!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Encodings of distinct words in byte-level characters.

        The words in sorted order are the trie's depth-first walk; ``lasts``
        holds the last token of every prefix on the path to the current node.
        """
        out, path, lasts = {}, "", [-1]
        for word in sorted(words):
            shared = len(os.path.commonprefix([path, word[:-1]]))
            del lasts[shared + 1 :]
            for at in range(shared + 1, len(word)):
                lasts.append(self._last_token(word, at, lasts, self.inner))
            path = word[:-1]
            ids = [self._last_token(word, len(word), lasts, self.final)]
            at = len(word) - len(self.pieces[ids[0]]) + len(self.suffix)
            while at:
                ids.append(lasts[at])
                at -= len(self.pieces[lasts[at]])
            out[word] = ids[::-1]
        return out

    def _learn(self, words: set[str]) -> None:
        """Encode new words and remember them."""
        spelled = {w: w if w.isascii() and w.isprintable() else "".join(map(self.bytes.__getitem__, w.encode())) for w in words}
        encoded = self.encode_words(set(spelled.values()))
        for word, spelling in spelled.items():
            ids = encoded[spelling]
            self.ids[word] = struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces: such a tokenizer file defines no other decoder."""
        return " ".join(map(self.pieces.__getitem__, ids))

    def split_words(self, text: str) -> list[str]:
        """The words of a text after normalization; white space is dropped."""
        # Characters are folded one by one: no special form for a sigma at a word's end.
        text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.word.findall(text.lower())

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as little-endian 32-bit integers, decoded text) of each whole text."""
        split = []
        for text in texts:
            pieces = self.at_special.split(text) if self.at_special and "<|" in text else [text]
            split.append([(p, []) if p in self.special else ("", self.split_words(p)) for p in pieces])
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        new = set().union(*[words for parts in split for _, words in parts]) - self.ids.keys()
        self._learn(new)
        for parts in split:
            encoded = []
            for special, words in parts:
                if special:
                    encoded.append(struct.pack("<I", self.special[special]))
                encoded += map(self.ids.__getitem__, words)
            ids = b"".join(encoded)
            yield ids, self.decode(np.frombuffer(ids, "<u4").tolist())
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.ids[word]


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> TrieEncoder:
    """The encoder of a tokenizer file on this machine, kept by the Python worker."""
    with open(path, encoding="utf-8") as f:
        return TrieEncoder(json.load(f))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Texts are encoded in groups of about this many characters: while a group is encoded,
# its separate words take many times the memory of its text.
GROUP_CHARS = 500_000


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: TrieEncoder, digests: bool) -> Iterator[pa.RecordBatch]:
    """The batches with ``tokens`` in place of their last column, the texts; one batch for each group of texts."""
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]
    types = (pa.int64(), pa.string() if digests else pa.list_(pa.int32()), pa.string())
    for batch in batches:
        kept, texts, at = batch.columns[:-1], batch.columns[-1], 0
        while at < len(texts):
            group, chars = [], 0
            while at + len(group) < len(texts) and (chars < GROUP_CHARS or not group):
                group.append(texts[at + len(group)].as_py())
                chars += len(group[-1])
            out = ([], [], [])
            for ids, decoded in encoder.encode_batch(group):
                out[0].append(len(ids) // 4)
                out[1].append(hashlib.sha256(ids).hexdigest() if digests else np.frombuffer(ids, "<i4"))
                out[2].append(hashlib.sha256(decoded.encode()).hexdigest() if digests else decoded)
            tokens = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(out, types, strict=True)], names=names)
            rows = [c.slice(at, len(group)) for c in kept]
            at += len(group)
            del group, out
            yield pa.RecordBatch.from_arrays([*rows, tokens], names=[*batch.schema.names[:-1], "tokens"])
        # Let go of these texts before the next ones are read.
        batch = kept = texts = tokens = rows = None


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` without its text, with ``tokens``: (n_tokens, ids, decoded), or digests of the latter two.

    ``ids`` are token ids; ``decoded`` is the text read back from them. With
    ``digests`` both come as lower-case hex SHA-256, of the ids as
    little-endian 32-bit integers and of the decoded UTF-8 text. A null text
    is encoded as an empty one: no tokens. The tokenizer file must be present
    on every machine. A column already called ``tokens`` is replaced.
    """
    path = tokenizer or default_tokenizer()
    kept = [c for c in docs.columns if c != text and c.lower() != "tokens"]
    body = unused_name(docs, "body_")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], whole_text(F.col(text)).alias(body))
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "n_tokens long, ids array<int>, decoded string"
    schema = source.drop(body).withColumn("tokens", F.lit(None).cast(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, load_encoder(path), digests)

    return source.mapInArrow(run, schema)
