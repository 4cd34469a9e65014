"""Token ids and token counts of whole texts, as the ``tokenizers`` library gives them.

Vocabulary files are read where the job is planned and travel to the tasks with
it, so executors need no copy. Their size is fixed by the vocabulary.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from changeflow.llm.tables import kept, slices
from changeflow.llm.words import pieces_of, span_hashes

MEMORY_WORDS = 1_000_000  # words that a worker remembers
MEMORY_STRINGS = 250_000

# How vocabularies with word ends divide a lower-cased text; the pattern is part of the format.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_LATIN = [chr(b) for b in range(256)]
_LATIN_LOWER = np.array([ord(c.lower()) for c in _LATIN], np.uint8)
_LATIN_KINDS = np.array([
    _SPACE if c in "\t\n\v\f\r \x85\xa0" else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(c)[0], _OTHER) for c in _LATIN], np.uint8)

# How byte-level vocabularies split a text before merging; the pattern is part of the format.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def vocabulary(path: str) -> str:
    """The text of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _latin_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of the words into which ``SPLIT`` divides lower-cased Latin-1 text that ends in a space."""
    kinds = _LATIN_KINDS[raw]
    change = np.concatenate(([True], kinds[1:] != kinds[:-1])) | (kinds == _NUMBER)
    starts = change & (kinds != _SPACE)
    ends = np.concatenate((change[1:], [True])) & (kinds != _SPACE)
    marks = np.flatnonzero(starts & (raw == ord("'")))
    after = np.concatenate((raw, [0, 0]))
    one, two = after[marks + 1], after[marks + 2]
    short = np.isin(one, list(b"stmd"))
    long = np.isin(one.astype(int) * 256 + two, [a * 256 + b for a, b in (b"re", b"ve", b"ll")])
    for which, size in ((short, 2), (long, 3)):  # an apostrophe takes these letters along
        at = marks[which]
        ends[at] = starts[at + 1] = False
        ends[at + size - 1] = True
        starts[at + size] |= kinds[at + size] == _LETTER
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _loaded(source: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Token ids of texts, as unsigned 32-bit little-endian numbers, for vocabularies that never join text across words.

    ``SPLIT`` is how such a vocabulary divides a text into words. Texts of
    Latin-1 characters are divided all at once, as arrays of bytes, and each
    different word, told by a 64-bit hash, is encoded once and remembered; of
    ``MEMORY_WORDS`` the half that came first is then forgotten. The library
    encodes other texts, those that hold a special string, and all texts if the
    vocabulary divides them in another way.
    """

    def __init__(self, source: str) -> None:
        self.library, self.single = _loaded(source), _loaded(source)
        self.single.normalizer = normalizers.Sequence([])
        self.single.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self.library.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        splits = json.dumps(SPLIT) in source
        self.apart = regex.compile("|".join(map(regex.escape, special)) or r"(?!)") if splits else regex.compile("")
        self.words: dict[int, bytes] = {}

    def encoded(self, texts: Sequence[str | None]) -> list[bytes]:
        """The token ids of each text; a null text has none."""
        out, plain, places = [b""] * len(texts), [], []
        for i, text in enumerate(texts):
            try:
                raw = (text or "").encode("latin-1")
            except UnicodeEncodeError:
                raw = None
            if raw is None or self.apart.search(text or ""):
                out[i] = b"".join(
                    np.array(self.library.encode_batch_fast([piece], add_special_tokens=False)[0].ids, "<u4").tobytes()
                    for piece in pieces_of(text or "", 1 << 20))
            else:
                plain.append(raw)
                places.append(i)
        if plain:
            ids, cuts = self._of_latin(plain)
            for i, (a, b) in zip(places, itertools.pairwise(cuts.tolist()), strict=True):
                out[i] = ids[a:b].tobytes()
        return out

    def _of_latin(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids begin (one more entry than texts)."""
        raw = _LATIN_LOWER[np.frombuffer(b" ".join((*texts, b"")), np.uint8)]
        starts, ends = _latin_words(raw)
        found, first, which = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        hashes = found.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.words]
        if len(self.words) + len(new) > MEMORY_WORDS:
            for h in list(itertools.islice(self.words, len(self.words) // 2)):
                del self.words[h]
            new = [i for i, h in enumerate(hashes) if h not in self.words]
        text = raw.tobytes().decode("latin-1")
        for some in itertools.batched(new, 10_000):
            at = first[list(some)]
            words = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            ids = np.array(self.single.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.closing[ids]) + 4).tolist()]
            known = ids.tobytes()
            self.words.update((hashes[i], known[a:b]) for i, (a, b) in zip(some, itertools.pairwise(cuts), strict=True))
        own = [self.words[h] for h in hashes]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        begins = np.cumsum(sizes) - sizes
        times = sizes[which]
        ends_at = np.cumsum(times)
        ids = np.frombuffer(b"".join(own), "<u4")[np.repeat(begins[which] - ends_at + times, times) + np.arange(times.sum())]
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        return ids, np.concatenate(([0], ends_at))[bounds]


class TokenCounter(dict[str, int]):
    """How many tokens strings seen before have. It starts anew when it holds ``MEMORY_STRINGS``."""

    def __init__(self, source: str) -> None:
        self.tokenizer = _loaded(source)

    def learn(self, texts: set[str]) -> None:
        """Make sure that all ``texts`` are known."""
        missing = {t for t in texts if t not in self}
        if len(self) + len(missing) > MEMORY_STRINGS:
            self.clear()
            missing = texts
        for some in itertools.batched(missing, 10_000):
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.update(zip(some, map(len, encoded), strict=True))


def token_ids(documents: DataFrame, source: str, end_id: int | None = None, piece_tokens: int = 4096,
              keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every document, cut into pieces of ``piece_tokens``.

    Every piece also has its document's ``keep`` columns.

    Each different word is encoded once and remembered. ``ids`` are unsigned 32-bit
    little-endian numbers; ``end_id`` closes every document. Only documents
    longer than a piece are cut. A null or empty text holds ``end_id`` alone, and
    has one empty piece without it.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(f"words {hash(source)}", lambda: WordEncoder(source))
        end = b"" if end_id is None else np.uint32(end_id).tobytes()
        for part in slices(batches, "text", keep=True):
            pieces: list[tuple] = []
            for row, ids in enumerate(known.encoded(part["text"].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, max(len(ids), 1), 4 * piece_tokens)):
                    cut = ids[at : at + 4 * piece_tokens]
                    pieces.append((row, piece, at // 4, len(cut) // 4, cut))
            owners, *columns = zip(*pieces, strict=True)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(part[c].take(pa.array(owners)) for c in ("doc_id", *keep)),
                 *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", *keep, "piece", "start", "length", "ids"])

    kept_types = "".join(f", `{c}` {t}" for c, t in rows.select(*keep).dtypes)
    return rows.mapInArrow(run, f"doc_id long{kept_types}, piece int, start long, length long, ids binary")


def whole_tokens(source: str) -> frozenset[str]:
    """Vocabulary strings proven to encode alone as one token, each a single pre-token."""
    tokenizer = _loaded(source)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = [i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in special]
    texts = tokenizer.decode_batch([[i] for i in ids])
    alone = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(
        text for text, i, found in zip(texts, ids, alone, strict=True)
        if found.ids == [i] and PRE_TOKENS.findall(text) == [text]
    )


def token_counts(documents: DataFrame, source: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document for a byte-level vocabulary.

    Which vocabulary strings stand for themselves is proven once, when the job
    is planned. A pre-token among them counts one; only the others are merged,
    and their counts remembered. A special string inside a text is its one
    token, as the library has it. A null text counts as empty.
    """
    whole = whole_tokens(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(f"counts {hash(source)}", lambda: TokenCounter(source))
        special = [t.content for t in known.tokenizer.get_added_tokens_decoder().values()]
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        for part in slices(batches, "text", keep=True):
            texts, sizes, counts, rest = part["text"].to_pylist(), [], [], []
            for text in texts:
                pieces = cut.split(text or "")
                found = [t for piece in pieces for t in PRE_TOKENS.findall(piece)]
                others = [t for t in found if t not in whole]
                sizes.append(len((text or "").encode()))
                counts.append(len(pieces) - 1 + len(found) - len(others))
                rest.append(others)
            known.learn(set(itertools.chain.from_iterable(rest)))
            counts = [n + sum(map(known.__getitem__, others)) for n, others in zip(counts, rest, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
