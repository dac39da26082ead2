"""SentencePiece encoding (using a batched Viterbi search) and decoding.

For a unigram model, the best path maximizes the sum of piece scores. That sum is meaningless for a
BPE model, so transitions are restricted to pairs of pieces that BPE merging would leave adjacent.
Exactly one path satisfies this constraint, and it matches the library's encoding (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Texts,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    text_or_empty,
)
from swipewatch.llm.piece_model import HASH_BASE, SPACE, PieceModel

_SHORT_WORD, _LONG_WORD, _FEW_WORDS = 20, 1024, 32
_DECODE_BATCH_SIZE = 256
_ENCODING_COLUMNS = ["token_ids", "n_tokens", "round_trip"]


def _to_symbol_ids(model: PieceModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return character ids, with byte fallback for unknown characters, and each text's offset."""
    escaped = [
        f" {text}".replace(" ", SPACE) if text else "" for text in texts.to_strings()
    ]
    code_points = np.frombuffer("".join(escaped).encode("utf-32-le"), "<i4")
    offsets = lengths_to_offsets([len(text) for text in escaped])
    symbols = model.character_ids.take(code_points, mode="clip")

    unknown_idx = np.flatnonzero(symbols < 0)
    fallback_bytes = code_points[unknown_idx].tobytes().decode("utf-32-le").encode()
    insert_idx = np.repeat(
        unknown_idx, np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points[unknown_idx])
    )
    symbols = np.insert(symbols, insert_idx, -1)
    symbols[symbols < 0] = model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return symbols, offsets + np.searchsorted(insert_idx, offsets)


def viterbi(model: PieceModel, words: np.ndarray) -> np.ndarray:
    """Segment equal-length words, one per row.

    The result holds each piece id at the position of its last character, and -1 elsewhere.
    """
    n_words, length = words.shape
    word_idx = np.arange(n_words)
    best_scores = np.zeros((length + 1, n_words))
    backpointers = np.zeros((length + 1, n_words), np.int32)
    hashes = np.zeros((model.longest + 1, n_words), np.uint64)
    for end, symbol in enumerate(words.T.astype(np.uint64) + 1, 1):
        # Row k corresponds to the substring of length k + 1 ending at this position.
        max_len = min(end, model.longest)
        hashes[1 : max_len + 1] = hashes[:max_len] * HASH_BASE + symbol
        pieces = model.probe(hashes[1 : max_len + 1])
        path_scores = np.where(
            pieces >= 0,
            best_scores[end - max_len : end][::-1] + model.scores[pieces],
            -np.inf,
        )
        if model.merged:
            row, column = np.nonzero(path_scores[: end - 1] > -np.inf)
            is_invalid = ~model.may_follow(
                backpointers[end - 1 - row, column], pieces[row, column]
            )
            path_scores[row[is_invalid], column[is_invalid]] = -np.inf
        best_idx = path_scores.argmax(axis=0)
        best_scores[end], backpointers[end] = (
            path_scores[best_idx, word_idx],
            pieces[best_idx, word_idx],
        )

    piece_ids = np.full((n_words, length), -1, np.int32)
    end = np.full(n_words, length)
    while len(word_idx):
        piece_ids[word_idx, end - 1] = piece = backpointers[end, word_idx]
        end = end - model.lengths[piece]
        word_idx, end = word_idx[end > 0], end[end > 0]
    return piece_ids


def _build_lattice(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Return a word's candidate piece ids, indexed by ``[start, length - 1]``.

    Entries with no matching piece are -1. The last row represents the end of the word.
    """
    lattice = np.full((len(word) + 1, model.longest), -1, np.int32)
    hashes = np.zeros(len(word) + 1, np.uint64)
    for column in range(model.longest):
        hashes = hashes[:-1] * HASH_BASE + word[column:].astype(np.uint64) + 1
        lattice[: len(hashes), column] = model.probe(hashes)
    return lattice


def _viterbi_long_word(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Run Viterbi on a single very long word, where per-character NumPy calls are too slow."""
    lattice = _build_lattice(model, word)
    invalid_pairs = set()
    starts = np.nonzero(lattice >= 0)[0]
    pieces = lattice[lattice >= 0]
    if model.merged:
        ends = starts + model.lengths[pieces]
        for next_pieces in (column[ends] for column in lattice.T):
            pairs = np.unique(
                (pieces.astype(np.int64) << 32 | next_pieces)[next_pieces >= 0]
            )
            invalid_pairs.update(
                pairs[~model.may_follow(*np.divmod(pairs, 1 << 32))].tolist()
            )

    scores = model.scores.tolist()
    lengths = model.lengths.tolist()
    best_scores = [0.0] + [-np.inf] * len(word)
    backpointers = [-1] * (len(word) + 1)
    for start, piece in zip(memoryview(starts), memoryview(pieces)):
        end = start + lengths[piece]
        path_score = best_scores[start] + scores[piece]
        if (
            path_score > best_scores[end]
            and backpointers[start] << 32 | piece not in invalid_pairs
        ):
            best_scores[end], backpointers[end] = path_score, piece

    piece_ids = np.full(len(word), -1, np.int32)
    end = len(word)
    while end:
        piece_ids[end - 1] = backpointers[end]
        end -= lengths[backpointers[end]]
    return piece_ids


def _segment_words(
    model: PieceModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Segment concatenated words, batched by length.

    Long words are rare, so they are padded to a power of two with a byte token that never merges.
    """
    piece_ids = np.empty_like(symbols)
    lengths = np.diff(offsets)
    widths = np.where(
        lengths <= _SHORT_WORD, lengths, 1 << np.ceil(np.log2(lengths)).astype(int)
    )
    for width in np.unique(widths):
        positions = offsets[:-1][widths == width, None] + np.arange(width)
        in_word = positions < offsets[1:][widths == width, None]
        words = np.where(
            in_word, symbols.take(positions, mode="clip"), model.byte_ids[0]
        )
        if width > _LONG_WORD and len(words) < _FEW_WORDS:
            pieces = np.array([_viterbi_long_word(model, word) for word in words])
        else:
            pieces = viterbi(model, words)
        piece_ids[positions[in_word]] = pieces[in_word]
    return piece_ids


def _encode(model: PieceModel, texts: Texts) -> pa.Array:
    symbols, offsets = _to_symbol_ids(model, texts)
    words, first_word = Texts(symbols, offsets).cut(model.starts_word(symbols))
    unique_words, inverse_idx = Texts(
        symbols.view(np.uint8), symbols.itemsize * words.offsets
    ).distinct()
    word_symbols = unique_words.data.view(symbols.dtype)
    word_offsets = unique_words.offsets // symbols.itemsize
    ids = _segment_words(model, word_symbols, word_offsets)
    encoded = build_list_array(
        lengths_to_offsets(ids >= 0)[word_offsets], ids[ids >= 0]
    ).take(inverse_idx)
    return build_list_array(encoded.offsets.to_numpy()[first_word], encoded.values)


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text as piece ids without BOS or EOS tokens. Null or empty text yields no ids."""
    return map_texts(partial(_encode, model), text, "array<int>")


def _decode(model: PieceModel, rows: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
    ids = rows.flatten().fill_null(-1).to_numpy()
    sentinel_id = len(model.surfaces)
    ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
    pieces = Texts.of(pa.array([*model.surfaces, b""]).take(ids))
    texts = Texts(pieces.data, pieces.offsets[offsets])

    # Encoding prepends a space. Strip it if the first non-empty piece starts a word.
    first_piece = np.searchsorted(pieces.offsets, texts.offsets[:-1], "right") - 1
    has_prefix_space = np.append(model.opens_word, False)[
        np.append(ids, sentinel_id)[first_piece]
    ]
    strings = pa.array(texts.to_strings(), pa.string())
    return pc.if_else(has_prefix_space, pc.utf8_slice_codeunits(strings, 1), strings)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. The round trip is lossless except that U+2581 becomes a space.

    Null arrays, null or out-of-range ids, and control tokens decode to the empty string. Invalid
    UTF-8 bytes become U+FFFD.
    """

    def decode_rows(rows: pa.Array) -> pa.Array:
        batches = (
            rows[i : i + _DECODE_BATCH_SIZE]
            for i in range(0, len(rows), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays([_decode(model, batch) for batch in batches])

    return F.arrow_udf(decode_rows, "string")(token_ids)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Existing columns with these names are replaced, and all others are passed through.
    """

    def encode_and_verify(texts: Texts) -> pa.Array:
        ids = _encode(model, texts)
        is_lossless = pc.equal(_decode(model, ids).cast(pa.binary()), texts.to_arrow())
        arrays = [ids, ids.value_lengths().cast(pa.int64()), is_lossless]
        return pa.StructArray.from_arrays(arrays, _ENCODING_COLUMNS)

    return_type = "struct<token_ids: array<int>, n_tokens: long, round_trip: boolean>"
    passthrough = F.struct("*").alias("others")
    encoded = map_texts(encode_and_verify, text_or_empty(), return_type).alias(
        "encoded"
    )
    return (
        docs.drop(*_ENCODING_COLUMNS)
        .select(passthrough, encoded)
        .select("others.*", "encoded.*")
    )
