"""A SentencePiece BPE vocabulary stored as arrays for vectorised batch lookups."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

_SLOTS_PER_MERGE = 8


class PieceModel:
    """The vocabulary of a ``.model`` file with byte fallback and no text normalisation.

    Both are required for lossless encoding. The ``unknown`` id represents an out-of-vocabulary
    character or a pair of pieces that cannot merge. ``ranks`` gives merge priority by resulting
    piece, lowest rank first, and ``surfaces`` holds the bytes that each id decodes to.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        test_text = " Ａ  ﬁ\t"
        if (
            self.unknown in self.byte_ids
            or processor.decode(processor.encode(test_text)) != test_text
        ):
            raise ValueError(f"{path} cannot encode every text without loss")

        ids = range(processor.get_piece_size())
        special_ids = {
            self.unknown,
            *self.byte_ids.tolist(),
            *filter(processor.is_control, ids),
        }
        raw_pieces = ["" if i in special_ids else processor.id_to_piece(i) for i in ids]
        piece_texts = [piece.replace(SPACE_MARK, " ") for piece in raw_pieces]
        surfaces = [piece.encode() for piece in piece_texts]
        surfaces[self.unknown] = "�".encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.ranks = np.unique(
            [-processor.get_score(i) for i in ids], return_inverse=True
        )[1]
        self.ranks[self.unknown] = len(ids)

        vocab = {piece: i for i, piece in enumerate(piece_texts) if piece}
        self._index_characters(vocab)
        self._index_merges(vocab)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id for each code point."""
        return self._symbols.take(code_points, mode="clip")

    def may_join(self, symbols: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs in any piece."""
        char_indices = self._letters.take(symbols)
        return self._adjacent.take(
            char_indices[:-1] * len(self._adjacent) + char_indices[1:]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``unknown`` if the pair cannot merge."""
        slots = self._shifts.take(left) + self._scatter.take(right)
        return np.where(
            self._owners.take(slots) == left, self._products.take(slots), self.unknown
        )

    def _index_characters(self, vocab: dict[str, int]) -> None:
        char_ids = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        self._symbols = np.full(max(char_ids) + 2, self.unknown, np.int32)
        self._symbols[list(char_ids)] = list(char_ids.values())

        bigrams = {pair for piece in vocab for pair in zip(piece, piece[1:])}
        symbols = np.array([(vocab[first], vocab[second]) for first, second in bigrams])
        alphabet = np.unique(symbols)
        self._letters = np.zeros(len(self.ranks), np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._adjacent[*self._letters[symbols].T] = True

    def _index_merges(self, vocab: dict[str, int]) -> None:
        """Build a perfect hash by row displacement, shifting each left piece's row to free slots."""
        merges: dict[int, dict[int, int]] = defaultdict(dict)
        for piece, merged_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]]][vocab[piece[split:]]] = merged_id

        size = max(_SLOTS_PER_MERGE * sum(map(len, merges.values())), len(self.ranks))
        rng = np.random.default_rng(0)
        self._scatter = rng.choice(size, len(self.ranks), replace=False)
        self._shifts = np.zeros_like(self._scatter)
        self._owners = np.full(2 * size, -1, np.int32)
        self._products = np.zeros(2 * size, np.int32)
        shift = 0
        for left, row in sorted(merges.items(), key=lambda item: -len(item[1])):
            slots = self._scatter[list(row)]
            while self._owners[slots + shift].max() >= 0:
                shift = (shift + 1) % size
            self._shifts[left] = shift
            self._owners[slots + shift], self._products[slots + shift] = left, list(
                row.values()
            )
