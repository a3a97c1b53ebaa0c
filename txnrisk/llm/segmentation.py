"""SentencePiece n-best encoding and decoding.

Subword regularisation trains on multiple segmentations of each text. Pieces never cross word boundaries, so
a text's lattice is a chain of word lattices. Its n best paths can differ from the best path only in the
n - 1 words whose second-best path has the smallest score loss, so only those words are searched further.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.errors import SettingError
from txnrisk.functions.columns import named
from txnrisk.llm.arrays import (
    to_binary_array,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    slice_by_weight,
    slice_text_batches,
)
from txnrisk.llm.corpus import (
    pack_passthrough_columns,
    select_document_texts,
    well_formed_text,
)
from txnrisk.llm.lattice import (
    DEVIATION_PENALTY,
    NO_PATH,
    SCORE_UNIT,
    Lattice,
    PieceTrie,
)
from txnrisk.llm.tokenizer_files import (
    SPACE_MARK,
    PieceModel,
    cache_per_worker,
    read_tokenizer,
)
from txnrisk.llm.word_cache import WordCache
from txnrisk.llm.words import get_utf8_buffers

# A lattice uses about 600 bytes of memory per character.
LATTICE_BYTES = 1 << 14
IDS_PER_BATCH = 1 << 18

SEGMENTATION_SCHEMA = "rank int, deviations int, score double, ids array<int>"


def encode_n_best(
    docs: DataFrame, model_path: str, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Return one row for each of a text's top `n_best` segmentations, or for all of them if there are fewer.

    The output has the input columns except `text`, then `rank` (1-based), `deviations`, `score` and `ids`.
    Rank 1 is SentencePiece's own encoding. The rest are ordered by fewest deviations (adjacent piece pairs
    that BPE merges would not produce), then by score (a log probability). Ties are broken deterministically.
    Unknown characters use byte fallback, so every row decodes to the normalised text. If `verify` is set,
    each row is decoded in the same task, and `round_trip` reports whether the result equals the input text.

    Null or empty text has one segmentation with no ids, and long texts are never truncated. Rows with a
    null id are dropped, rows are deduplicated by id, input columns that share a name with a result column
    are replaced, and empty input returns no rows.
    """
    if n_best < 1:
        raise SettingError(f"n_best must be at least 1, not {n_best}")
    content = read_tokenizer(model_path)
    segmenter, decoder = (
        cache_per_worker(docs.sparkSession, factory, content)
        for factory in (_Segmenter, _PieceDecoder)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_indices, ranks, scores, ids = map(
                list, zip(*segmenter().n_best(batch["text"].to_pylist(), n_best))
            )
            deviations, costs = np.divmod(-np.array(scores), DEVIATION_PENALTY)
            columns = {
                "others": batch["others"].take(row_indices),
                "rank": pa.array(ranks, pa.int32()),
                "deviations": deviations.astype(np.int32),
                "score": -costs * SCORE_UNIT,
                "ids": to_list_array(
                    np.concatenate(ids), np.array(list(map(len, ids)))
                ),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    decoder().spell(columns["ids"]), batch["text"].take(row_indices)
                )
            yield pa.record_batch(columns)

    schema = StructType.fromDDL(
        f"{SEGMENTATION_SCHEMA}, round_trip boolean" if verify else SEGMENTATION_SCHEMA
    )
    texts = select_document_texts(
        docs, pack_passthrough_columns(docs, *schema.names)
    ).select("others", well_formed_text())
    return texts.mapInArrow(
        encode, StructType([texts.schema["others"], *schema])
    ).select("others.*", *schema.names)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing it if it exists.

    Null `ids` decode to null and an empty array to an empty string. Control pieces produce no text. A null
    or out-of-vocabulary id decodes as the unknown piece, and invalid UTF-8 as U+FFFD. All rows and other
    columns are preserved.
    """
    decoder = cache_per_worker(
        df.sparkSession, _PieceDecoder, read_tokenizer(model_path)
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder().spell(ids)

    text = F.make_valid_utf8(decode_ids(F.col("ids")).cast("string"))
    return df.select(*map(named, df.drop("text").columns), text.alias("text"))


class _Segmenter:
    """Finds the n best segmentations of texts, caching the best path for each word."""

    def __init__(self, content: bytes):
        self.model = PieceModel.parse(content)
        self.trie = PieceTrie(self.model)
        self.cache = WordCache(self._best_paths)

    def n_best(
        self, texts: list[str], n: int
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield the text index, rank, score and piece ids of each segmentation."""
        words, bounds = self._words(texts)
        best = self.cache.rows_for(words)
        ids = best["ids"].flatten().to_numpy()
        id_offsets = lengths_to_offsets(best["ids"].value_lengths().to_numpy())
        scores = list_sums(best["score"].to_numpy(), np.diff(bounds))
        losses = best["runner_up_loss"].to_numpy()

        candidate_indices = [
            start + _lowest_loss_indices(losses[start:end], n - 1)
            for start, end in pairwise(bounds)
        ]
        candidate_words = words.take(
            np.concatenate(candidate_indices)
        ).dictionary_encode()
        lattice = Lattice(self.trie, candidate_words.dictionary.to_pylist())
        paths = [
            lattice.n_best(word_id, n)
            for word_id in range(len(candidate_words.dictionary))
        ]
        paths_iter = (paths[word_id] for word_id in candidate_words.indices.to_pylist())

        for text_idx, word_indices in enumerate(candidate_indices):
            beam, cursor = [(0, [])], id_offsets[bounds[text_idx]]
            for word_idx, word_paths in zip(word_indices, paths_iter):
                gap_ids, cursor = (
                    ids[cursor : id_offsets[word_idx]],
                    id_offsets[word_idx + 1],
                )
                expanded = [
                    (loss + delta, [*parts, gap_ids, path])
                    for loss, parts in beam
                    for delta, path in word_paths
                ]
                beam = heapq.nsmallest(
                    n, expanded, key=lambda hypothesis: hypothesis[0]
                )
            suffix_ids = ids[cursor : id_offsets[bounds[text_idx + 1]]]
            for rank, (loss, parts) in enumerate(beam, 1):
                yield text_idx, rank, scores[text_idx] - loss, np.concatenate(
                    [*parts, suffix_ids]
                )

    def _words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the words of the normalised texts, with leading spaces, and each text's offset into them."""
        normalised = [
            self.model.processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts
        ]
        data, offsets = get_utf8_buffers(pa.array(normalised))
        is_space = data == ord(" ")
        is_boundary = np.append(is_space, False) & ~np.append(True, is_space)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, np.diff(word_offsets)).view(
            pa.string()
        ), np.searchsorted(word_offsets, offsets)

    def _best_paths(self, words: pa.Array) -> pa.RecordBatch:
        batch = pa.record_batch({"text": words})
        results = []
        for chunk in (
            slice_text_batches([batch], LATTICE_BYTES) if len(words) else [batch]
        ):
            ids, counts, scores, losses = Lattice(
                self.trie, chunk["text"].to_pylist()
            ).best_paths()
            results.append(
                pa.record_batch(
                    {
                        "ids": to_list_array(ids, counts),
                        "score": scores,
                        "runner_up_loss": losses,
                    }
                )
            )
        return pa.concat_batches(results)


def _lowest_loss_indices(losses: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest losses, excluding `NO_PATH`. Ties go to the lower index."""
    cutoff = np.partition(losses, count)[count] if count < len(losses) else NO_PATH
    candidates = np.flatnonzero(losses <= min(cutoff, NO_PATH - 1))
    return np.sort(candidates[np.argsort(losses[candidates], kind="stable")[:count]])


class _PieceDecoder:
    """Decodes piece ids to bytes. A text's first piece is decoded without the leading space added by encoding."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        initial_forms = [
            model.processor.decode([piece_id]).encode()
            for piece_id in range(model.processor.get_piece_size())
        ]
        for byte, piece_id in enumerate(model.byte_ids):
            initial_forms[piece_id] = bytes([byte])
        regular_forms = list(initial_forms)
        for piece, piece_id in model.ids.items():
            regular_forms[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self.size = len(regular_forms)
        self.unknown = model.processor.unk_id()
        self.is_spelled = np.array(list(map(bool, regular_forms)))
        self.spellings = pa.array(regular_forms + initial_forms, pa.binary())

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        chunks = slice_by_weight(
            pa.record_batch({"ids": id_lists}),
            id_lists.value_lengths().fill_null(0).to_numpy(),
            IDS_PER_BATCH,
        )
        return pa.concat_arrays([self._spell(chunk["ids"]) for chunk in chunks])

    def _spell(self, id_lists: pa.ListArray) -> pa.Array:
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_offsets(counts)
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown).astype(
            np.int32
        )
        nonempty_indices = np.flatnonzero(np.append(self.is_spelled[ids], True))
        first_indices = nonempty_indices[np.searchsorted(nonempty_indices, bounds[:-1])]
        ids[first_indices[first_indices < bounds[1:]]] += self.size
        data, offsets = get_utf8_buffers(self.spellings.take(ids))
        return pc.if_else(
            id_lists.is_valid(), to_binary_array(data, np.diff(offsets[bounds])), None
        )
