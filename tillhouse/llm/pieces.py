"""SentencePiece encoding with seeded merge dropout, and its exact reverse.

BPE keeps an agenda of the neighbouring symbols that form a piece, and always takes the best, the
leftmost on a tie. With dropout (Provilkov et al., "BPE-Dropout", 2020) the candidate taken is
sometimes skipped instead of merged. Here a hash of the row's key, the place and the two symbols
decides that, so a segmentation depends neither on partitions nor on how often a task was run.

No merge joins two characters that are neighbours in no piece. So a text falls into short segments
with agendas of their own, and a task advances those of many segments in step, as array operations.
"""

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, lit, make_valid_utf8, xxhash64

from tillhouse.llm.arrays import (
    texts_to_bytes,
    mix64,
    sizes_to_offsets,
    ranges,
    slice_by_size,
    slice_texts,
    bytes_to_texts,
)
from tillhouse.llm.columns import named, exclude_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SLICE_BYTES = 1 << 18
_STEP_WIDTHS = (4, 8, 16, 64)
_PLACE_BITS = 6
_NO_POSITION = -1


class PieceModel:
    """The pieces of a BPE model with byte fallback, read from a local file.

    Without a path it is `DEFAULT_MODEL` in the folder that TOKENIZER_DIR names. Texts get a leading
    space and are not normalized, so a model that expects anything else is refused.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        source = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = source.get_piece_size()
        self.byte_ids = np.array(
            [source.piece_to_id(f"<0x{n:02X}>") for n in range(256)], np.int32
        )
        special = source.is_control, source.is_unknown, source.is_byte, source.is_unused
        ids = {
            source.id_to_piece(n).replace(_SPACE_MARK, " "): n
            for n in range(self.size)
            if not any(is_special(n) for is_special in special)
        }

        # One more id than the model has stands for no piece, and ranks behind all of them.
        scores = np.array([source.get_score(n) for n in range(self.size)])
        self.ranks = np.unique(np.append(-scores, np.inf), return_inverse=True)[
            1
        ].astype(np.int32)
        letters = {ord(piece): n for piece, n in ids.items() if len(piece) == 1}
        self.letter_ids = np.full(max(letters) + 2, self.size, np.int32)
        self.letter_ids[list(letters)] = list(letters.values())

        results = {}
        for piece, n in ids.items():
            for cut in range(1, len(piece)):
                results.setdefault(
                    (ids.get(piece[cut - 1]), ids.get(piece[cut])), self.size
                )
                results[ids.get(piece[:cut]), ids.get(piece[cut:])] = n
        pairs = np.array([pair for pair in results if None not in pair])
        self._pairs = pd.Index(pair_keys(*pairs.T))
        self._results = np.array(
            [*map(results.get, map(tuple, pairs)), self.size], np.int32
        )

        spellings = {n: piece.encode() for piece, n in ids.items()}
        spellings |= {n: bytes([byte]) for byte, n in enumerate(self.byte_ids.tolist())}
        self._spellings = pa.array(
            [spellings.get(n, b"") for n in range(self.size + 1)]
        )

        probe = " The  ﬁrst\tunbelievable tokenization 𝔘"
        if self.encode(pa.array([probe]), np.zeros(1), 0).to_pylist() != [
            source.encode(probe)
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps text as is"
            )

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols forms, and whether some piece could join the two."""
        rows = self._pairs.get_indexer(pair_keys(left, right))
        return self._results[rows], rows >= 0

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """The ids of each text, with the merges that its key drops."""
        spaced = [f" {text}" if text else "" for text in texts.to_pylist()]
        sizes = np.array([len(text) for text in spaced], np.int64)
        letters = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32)
        symbols = self.letter_ids.take(letters, mode="clip")
        unknown = np.flatnonzero(symbols == self.size)
        draws = mix64(ranges(mix64(keys).view(np.int64), sizes))
        ends = sizes_to_offsets(sizes)
        if len(letters):
            _MergeQueues(self, symbols, ends, draws, dropout).run()

        counts = (symbols != _NO_POSITION).astype(np.int64)
        counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], letters[unknown], "right"
        )
        ids = np.repeat(symbols, counts)
        spelt = letters[unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.size] = self.byte_ids[np.frombuffer(spelt, np.uint8)]
        offsets = pa.array(sizes_to_offsets(counts)[ends], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes that each list of ids spells, without the leading space."""
        ids = lists.flatten().fill_null(self.size).to_numpy()
        ids = np.where((ids < 0) | (ids > self.size), self.size, ids)
        data, offsets = texts_to_bytes(self._spellings.take(ids))
        offsets = offsets[sizes_to_offsets(_list_sizes(lists))]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        spaces = firsts[data[firsts] == ord(" ")]
        texts = bytes_to_texts(
            np.delete(data, spaces), offsets - np.searchsorted(spaces, offsets)
        )
        return pc.if_else(lists.is_null(), None, texts).cast(pa.binary())


def encode(
    model: PieceModel, text: Column, key: Column, dropout: float = 0.1
) -> Column:
    """The ids of a whole text of any length. Null gives null, and an empty text no ids.

    `key` is a non-null long that seeds the dropout. Without dropout the ids are SentencePiece's
    own, except that a literal U+2581 is spelt in bytes, or else it would come back as a space.
    Bytes that are not UTF-8 become U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for part in slice_texts(texts, _SLICE_BYTES):
                yield model.encode(texts[part], keys[part].to_numpy(), dropout)

    # Marked like this, the function is not run again for each use of its result.
    function = arrow_udf(encoded, "array<int>").asNondeterministic()
    return function(make_valid_utf8(text.cast("string")), key)


def decode(model: PieceModel, ids: Column) -> Column:
    """The text of a list of ids. Null gives null; null, control and unknown ids spell nothing."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for part in slice_by_size(_list_sizes(lists) + 1, _SLICE_BYTES):
                yield model.decode(lists[part])

    return make_valid_utf8(arrow_udf(decoded, "binary")(ids).cast("string"))


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row, replacing columns of those names.

    The dropout is keyed by `seed` and the id, so another seed gives another epoch's segmentation.
    Repeated rows get equal ids, all null ids share one key, and no rows give no rows.
    """
    key = xxhash64(lit(seed), named(id_column))
    ids = encode(model, named(text_column), key, dropout).alias("token_ids")
    others = map(named, exclude_columns(docs.columns, ["token_ids", "n_tokens"]))
    return docs.select(*others, ids).withColumn("n_tokens", array_size("token_ids"))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _MergeQueues:
    """Merges `symbols` in place. A symbol stays at its first letter's place; the others empty."""

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        text_ends: np.ndarray,
        draws: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._draws = draws
        self._dropped_below = np.uint64(round(dropout * 2**32))
        self._candidates, joinable = model.merges(symbols, np.roll(symbols, -1))
        joinable[text_ends - 1] = False
        lasts = np.flatnonzero(~joinable)
        self._sizes = np.diff(lasts, prepend=-1)
        self._starts = lasts - self._sizes + 1
        self._candidates[lasts] = model.size
        # Both have a spare last element, which takes what is written to `_NOWHERE`.
        self._next = np.arange(1, len(symbols) + 2)
        self._previous = self._next - 2
        self._next[lasts] = self._previous[self._starts] = _NO_POSITION

    def run(self) -> None:
        for narrower, width in zip((1, *_STEP_WIDTHS), _STEP_WIDTHS):
            chosen = (self._sizes > narrower) & (self._sizes <= width)
            self._run_in_step(self._starts[chosen], self._sizes[chosen], width)
        long = self._sizes > _STEP_WIDTHS[-1]
        self._run_from_heaps(self._starts[long], self._sizes[long])

    def _run_in_step(self, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Each column of a matrix is one segment's agenda, with a cell of rank and place per letter."""
        ranks = self._model.ranks << _PLACE_BITS
        done = ranks[-1]
        places = np.arange(width, dtype=np.int32)[:, None]
        agendas = (
            ranks[self._candidates[starts + np.minimum(places, sizes - 1)]] | places
        )
        while len(starts):
            best = agendas.min(axis=0)
            busy = np.flatnonzero(best < done)
            if 2 * len(busy) < len(starts):
                agendas = agendas.take(busy, axis=1)
                starts = starts[busy]
                continue
            cells, origins = agendas.reshape(-1), starts[busy]
            place = (best[busy] & (1 << _PLACE_BITS) - 1).astype(np.int64)
            cells[place * len(starts) + busy] = done
            merged, absorbed, sources, renewed = self._take(origins + place)
            cells[(absorbed - origins[merged]) * len(starts) + busy[merged]] = done
            place = renewed - origins[sources]
            cells[place * len(starts) + busy[sources]] = (
                ranks[self._candidates[renewed]] | place
            )

    def _run_from_heaps(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Long segments keep their agendas in heaps, where entries go stale instead of away."""
        ranks, none = self._model.ranks, self._model.size

        def entries(places: np.ndarray) -> Iterator[tuple[int, int, int]]:
            pieces = self._candidates[places]
            return zip(ranks[pieces].tolist(), places.tolist(), pieces.tolist())

        def has_candidate(heap: list) -> bool:
            while heap and heap[0][2] != none:
                _, place, piece = heap[0]
                if (
                    self._candidates[place] == piece
                    and self._symbols[place] != _NO_POSITION
                ):
                    return True
                heapq.heappop(heap)
            return False

        heaps = [
            sorted(entries(start + np.arange(size)))
            for start, size in zip(starts, sizes)
        ]
        while heaps := list(filter(has_candidate, heaps)):
            _, _, sources, renewed = self._take(
                np.array([heapq.heappop(h)[1] for h in heaps])
            )
            for source, entry in zip(sources.tolist(), entries(renewed)):
                heapq.heappush(heaps[source], entry)

    def _take(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge or skip the candidates at these places, of which no two are in one segment.

        Gives which were merged, with the places they absorbed; and which brought up a new
        candidate, with its place.
        """
        symbols, right = self._symbols, self._next[places]
        pieces = self._candidates[places]
        self._candidates[places] = self._model.size
        pairs = pair_keys(symbols[places], symbols[right]).view(np.uint64)
        draws = mix64(self._draws[places] + pairs) >> np.uint64(32)
        merged = np.flatnonzero(draws >= self._dropped_below)

        left, right = places[merged], right[merged]
        before = self._previous[left]
        after = self._next[right]
        symbols[left], symbols[right] = pieces[merged], _NO_POSITION
        self._next[left], self._previous[after] = after, left

        has_before = np.flatnonzero(before >= 0)
        has_after = np.flatnonzero(after >= 0)
        sources = merged[np.concatenate([has_before, has_after])]
        renewed = np.concatenate([before[has_before], left[has_after]])
        neighbours = symbols[renewed], symbols[self._next[renewed]]
        self._candidates[renewed] = self._model.merges(*neighbours)[0]
        return merged, right, sources, renewed
