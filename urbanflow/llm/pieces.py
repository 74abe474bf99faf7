"""Encoding and decoding texts with merge-type sentencepiece vocabularies.

A text's characters are merged pair by pair.  An agenda holds all adjacent
pairs whose union is in the vocabulary; the pair with the best score, and of
equal ones the leftmost, is merged first, and its new neighbours join the
agenda.  No piece goes on from a letter into the next blank, so each word is
encoded once for many texts, and words seen before are looked up.  The agendas
of many short words are the rows of a matrix and are worked off together; a long
word has a heap of its own.  Words and ids stay in Arrow's arrays, which take a
tenth of the memory of Python's objects.

Each batch's new words are also encoded by the sentencepiece library; a
difference stops the job instead of giving wrong numbers.
"""

from __future__ import annotations

import codecs
import heapq
import sys
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.shipping import share

BLANK = "▁"
#: A worker forgets the words that it doesn't need just now when it has seen so many.
MEMORY = 1_000_000
#: Texts of about so many bytes, or one longer text, are encoded or decoded at once.
BYTES_AT_ONCE = 8_000_000
#: Words are merged and compared with the library's so many at a time.
WORDS_AT_ONCE = 50_000
#: The library is given so many words at a time.
WORDS_COMPARED = 50
#: Words with more characters than this are merged one by one.
SHORT = 48


def _bytes_of(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and where each begins and the last ends."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbours that are about ``most`` together, or one that is larger."""
    whole, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(whole, most + (whole[start - 1] if start else 0), "right")))
        yield slice(start, end)
        start = end


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceModel:
    """A vocabulary of scored pieces with byte fallback, from the contents of a model file."""

    def __init__(self, model: bytes, checked: bool = True) -> None:
        self.model, self.checked = model, checked
        self._load()

    def __getstate__(self) -> tuple:
        return self.model, self.checked

    def __setstate__(self, state: tuple) -> None:
        self.model, self.checked = state
        self._load()

    def _load(self) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.end_id, self.ids, self.rank = library.eos_id(), {}, {}
        self.opens_with_blank = np.zeros(library.get_piece_size(), bool)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            self.opens_with_blank[i] = piece[:1] == BLANK
            if library.is_control(i):
                self.bytes_of.append(b"")
            elif library.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            elif library.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            else:
                self.ids[piece], self.rank[piece] = i, -library.get_score(i)
                self.bytes_of.append(piece.replace(BLANK, " ").encode())
        self.silent = np.array([not b for b in self.bytes_of])
        self.spelling = pa.array(self.bytes_of, pa.binary())
        self._tabulate()
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("pieces of this vocabulary go on across blanks")
        if library.encode("a  b ", out_type=str, add_bos=False)[0][0] != BLANK:
            raise ValueError("this vocabulary doesn't put a blank before a text")
        self.seen, self.seen_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _tabulate(self) -> None:
        """Tables for merging many words at once: ids of characters, and of the unions of two symbols.

        A character that is no piece has a negative id, from which ``~`` makes its code point.
        """
        size, pairs = len(self.bytes_of), {}
        self.id_of_character = ~np.arange(sys.maxunicode + 1, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.id_of_character[ord(piece)] = i
        characters = {c for piece in self.ids for c in piece}
        id_of = {**{c: int(self.id_of_character[ord(c)]) for c in characters}, **self.ids}
        for piece, union in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = id_of.get(piece[:cut]), id_of.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) + right] = union
        keys = np.array([*pairs, np.iinfo(np.int64).max], np.int64)
        order = np.argsort(keys)
        # The id ``size`` stands for pairs without a union; it ranks behind all others.
        self.pair_keys, self.pair_unions = keys[order], np.array([*pairs.values(), size], np.int32)[order]
        self.rank_of = np.full(size + 1, np.inf)
        for piece, i in self.ids.items():
            self.rank_of[i] = self.rank[piece]

    def _unions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_unions[at], len(self.bytes_of))

    def _merge_together(self, letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words and their ids, a row for each.  ``letters`` has the ids of all words' characters.

        Each turn merges the best pair of every row, so all rows get shorter by
        one; words of that length join them, and rows without a pair leave.
        """
        starts = np.cumsum(sizes) - sizes
        places, symbols, unions = np.empty(0, np.int64), None, None
        for width in range(sizes.max(initial=0), 0, -1):
            joining = np.flatnonzero(sizes == width)
            fresh = letters[starts[joining, None] + np.arange(width)]
            pairs = self._unions(fresh[:, :-1], fresh[:, 1:])
            places = np.concatenate((places, joining))
            symbols = fresh if symbols is None else np.concatenate((symbols, fresh))
            unions = pairs if unions is None else np.concatenate((unions, pairs))
            if width == 1:
                yield places, symbols
                return
            best = self.rank_of[unions].argmin(axis=1)  # of equal ones the leftmost
            union = unions[np.arange(len(best)), best]
            live = union < len(self.bytes_of)
            yield places[~live], symbols[~live]
            places, best, union = places[live], best[live], union[live]
            rows, columns = np.arange(len(best)), np.arange(width)
            symbols = symbols[live][columns != best[:, None] + 1].reshape(len(rows), width - 1)
            unions = unions[live][columns[:-1] != best[:, None]].reshape(len(rows), width - 2)
            symbols[rows, best] = union
            for shift in (0, 1):  # the pairs that begin and end with the union
                some = rows[(best >= shift) & (best - shift < width - 2)]
                at = best[some] - shift
                unions[some, at] = self._unions(symbols[some, at], symbols[some, at + 1])

    def merge_all(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, four bytes each; see ``merge``."""
        return [ids.values.to_numpy().tobytes() for ids in self._merge_words(pa.array(chunks, pa.string()))]

    def _merge_words(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each run of blanks and the word after it."""
        text = _bytes_of(words)[0].tobytes().decode().replace(" ", BLANK)
        letters = self.id_of_character[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        short, starts = (sizes > 0) & (sizes <= SHORT), np.cumsum(sizes) - sizes
        rows = [(np.flatnonzero(short)[places], ids)
                for places, ids in self._merge_together(letters[np.repeat(short, sizes)], sizes[short])]
        for i in np.flatnonzero(sizes > SHORT).tolist():
            rows.append((np.array([i]), np.array([self.merge(text[starts[i]:starts[i] + sizes[i]])])))
        widths = np.zeros(len(words), np.int64)
        for places, ids in rows:
            widths[places] = ids.shape[1]
        offsets = np.concatenate(([0], np.cumsum(widths)))
        found = np.empty(offsets[-1], np.int32)
        for places, ids in rows:
            found[offsets[places][:, None] + np.arange(ids.shape[1])] = ids
        if (found < 0).any():  # characters that are no pieces are spelled as bytes
            strange = found < 0
            spelled = [self._spelled(chr(~s)) for s in found[strange].tolist()]
            times = np.ones(len(found), np.int64)
            times[strange] = [len(s) for s in spelled]
            found, strange = np.repeat(found, times), np.repeat(strange, times)
            found[strange] = list(chain.from_iterable(spelled))
            offsets = np.concatenate(([0], np.cumsum(times)))[offsets]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found))

    def merge(self, chunk: str) -> list[int]:
        """Ids of a run of blanks and the word after it."""
        rank, pop, push = self.rank.get, heapq.heappop, heapq.heappush
        size, symbols = len(chunk), list(chunk)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for i in range(size - 1):
            union = chunk[i:i + 2]
            if (r := rank(union)) is not None:
                agenda.append((r, i, union))
        heapq.heapify(agenda)
        while agenda:
            _, i, union = pop(agenda)
            j = after[i]
            if j >= size or not symbols[i] or symbols[i] + symbols[j] != union:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = union, ""
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (r := rank(wider := union + symbols[k])) is not None:
                    push(agenda, (r, i, wider))
            h = before[i]
            if h >= 0 and (r := rank(wider := symbols[h] + union)) is not None:
                push(agenda, (r, h, wider))
        ids: list[int] = []
        for s in filter(None, symbols):
            known = self.ids.get(s)
            ids += [known] if known is not None else self._spelled(s)
        return ids

    def _spelled(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def _compare(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        """Stop if the library encodes any of the words in another way."""
        def theirs(texts: list[str]) -> np.ndarray:
            return np.fromiter(chain.from_iterable(self.library.encode(texts, num_threads=1)), np.int32)

        # Blanks without a word would join the next word's blanks; they are compared one by one.
        blank = pc.equal(pc.utf8_ltrim(words, " "), "")
        for w, own in zip(words.filter(blank).to_pylist(), ids.filter(blank).to_pylist()):
            if w != " " and self.library.encode(w[1:]) != own:  # the library leaves out the blank before an empty text
                raise ValueError(f"the library doesn't encode {w!r} as {own}")
        words, ids = words.filter(pc.invert(blank)), ids.filter(pc.invert(blank))
        data, offsets = _bytes_of(words)
        cuts, text = [*offsets[:-1:WORDS_COMPARED].tolist(), len(data)], data.tobytes()
        if not np.array_equal(theirs([text[a + 1:b].decode() for a, b in zip(cuts, cuts[1:])]), ids.flatten().to_numpy()):
            for w, own in zip(words.to_pylist(), ids.to_pylist()):
                if self.library.encode(w[1:]) != own:
                    raise ValueError(f"the library doesn't encode {w!r} as {own}")
            raise ValueError("the library encodes words in another way when they stand together")

    def _look_up(self, words: pa.StringArray) -> pa.Array:
        """Places of different words in ``seen``; those not seen yet are encoded."""
        at = pc.index_in(words, value_set=self.seen)
        new = words.filter(at.is_null())
        if not len(new):
            return at
        found = []
        for start in range(0, len(new), WORDS_AT_ONCE):
            some = new.slice(start, WORDS_AT_ONCE)
            found.append(self._merge_words(some))
            if self.checked:
                self._compare(some, found[-1])
        if len(self.seen) + len(new) > MEMORY:
            needed = at.drop_null()
            self.seen, self.seen_ids = self.seen.take(needed), self.seen_ids.take(needed)
        self.seen, self.seen_ids = pa.concat_arrays([self.seen, new]), pa.concat_arrays([self.seen_ids, *found])
        return pc.index_in(words, value_set=self.seen)

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of many texts in a row, without end ids, and where each text's ids end; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), BLANK, " ")
        for part in _parts(pc.binary_length(texts).to_numpy(), BYTES_AT_ONCE):
            some = texts[part]
            some = pc.binary_join_element_wise(pc.if_else(pc.equal(some, ""), "", " "), some, "")
            data, offsets = _bytes_of(some)
            # A word begins with the first of the blanks before it, or with its text.
            begins = data == ord(" ")
            begins[1:] &= ~begins[:-1]
            begins[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(begins).astype(np.int32)
            words = pa.StringArray.from_buffers(
                len(starts), pa.py_buffer(np.append(starts, np.int32(len(data)))), pa.py_buffer(data)).dictionary_encode()
            places = self._look_up(words.dictionary)
            ids = self.seen_ids.take(places.take(words.indices))
            ends = ids.offsets.to_numpy()[np.searchsorted(starts, offsets[1:])]
            found = ids.values.to_numpy().copy()
            del some, data, begins, starts, words, places, ids
            pa.default_memory_pool().release_unused()  # workers keep little between tasks
            yield found, ends

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, without an end id."""
        for ids, ends in self.encode_all(pa.array(texts, pa.string())):
            yield from np.split(ids, ends[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: bytes that are no UTF-8 become replacement characters, the first blank goes."""
        codecs.register_error("each_bad_byte", _each_bad_byte)
        bytes_of, text = self.bytes_of, ""
        for part in np.split(ids, np.flatnonzero(self.silent[ids])):  # characters don't go on past a control id
            text += b"".join([bytes_of[i] for i in part.tolist()]).decode("utf-8", "each_bad_byte")
        spoken = ids[~self.silent[ids]]
        return text[1:] if len(spoken) and self.opens_with_blank[spoken[0]] else text

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[str]:
        """The texts whose ids stand in a row; see ``decode``."""
        codecs.register_error("each_bad_byte", _each_bad_byte)
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
        for part in _parts(ends - starts, BYTES_AT_ONCE // 4):
            first, last = starts[part], ends[part]
            some = ids[first[0]:last[-1]]
            data, offsets = _bytes_of(self.spelling.take(pa.array(some)))
            quiet = np.concatenate(([0], np.cumsum(self.silent[some])))
            data = memoryview(data)
            for a, b in zip((first - first[0]).tolist(), (last - first[0]).tolist()):
                if a == b:
                    yield ""
                elif quiet[b - 1] > quiet[a]:  # control ids within the text
                    yield self.decode(some[a:b])
                else:
                    text = str(data[offsets[a]:offsets[b]], "utf-8", "each_bad_byte")
                    yield text[1:] if self.opens_with_blank[some[a]] else text
            del data
            pa.default_memory_pool().release_unused()


def read_model(path: str, checked: bool = True) -> PieceModel:
    """The model file at ``path`` on the machine that submits the job; its contents are broadcast."""
    with open(path, "rb") as file:
        return PieceModel(file.read(), checked)


def with_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``: the ids of each text and the end id.  Null counts as empty."""
    shared = share(docs.sparkSession, model)  # workers keep it, and the words in it, between tasks

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own, found, sizes = shared.value, [], []
        for ids, ends in own.encode_all(texts):
            found.append(np.insert(ids, ends, own.end_id))
            sizes.append(np.diff(ends, prepend=0) + 1)
        offsets = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return docs.withColumn("pieces", encode(F.col(f"`{text}`")))


def with_text(docs: DataFrame, model: PieceModel, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``pieces`` stand for; null ids give an empty text."""
    shared = share(docs.sparkSession, model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        return pa.array(shared.value.decode_all(ids.flatten().to_numpy(), np.cumsum(sizes)), pa.string())

    return docs.withColumn(text, decode(F.col(f"`{pieces}`")))
