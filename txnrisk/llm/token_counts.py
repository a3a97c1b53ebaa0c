"""Count tokens without materialising them.

A transducer reads characters sequentially, which cannot be vectorised. Texts are therefore split into
chunks that are processed in lockstep. Each chunk yields a map from its input state to its output state
and emitted token count, and a parallel scan composes these maps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.llm.arrays import lengths_to_offsets, slice_text_batches
from txnrisk.llm.corpus import select_document_texts, well_formed_text
from txnrisk.llm.tokenizer_files import PieceModel, cache_per_worker, read_tokenizer
from txnrisk.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer

# After this many characters, the state rarely depends on earlier input.
WARMUP_CHARS = 20


def count_tokens(docs: DataFrame, model_path: str, chunk_chars: int = 256) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8 size) and `n_tokens` (SentencePiece token count).

    Requires a BPE model with byte fallback and no user-defined pieces. BOS and EOS tokens are not counted,
    and their literal strings are treated as ordinary text. `chunk_chars` does not affect the result.

    Null or empty texts have zero tokens, and long texts are counted in full. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    if chunk_chars < 1:
        raise SettingError(f"chunk_chars must be at least 1, not {chunk_chars}")
    content = read_tokenizer(model_path)
    # Reject an unsupported model on the driver rather than in every task.
    PieceModel.parse(content).merge_ranks()
    get_transducer = cache_per_worker(docs.sparkSession, CountingTransducer, content)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = _count_batch_tokens(
                get_transducer(), batch["text"].to_pylist(), chunk_chars
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes")
    texts = select_document_texts(docs).select("doc_id", n_bytes, well_formed_text())
    return texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    transducer.limit_memory()
    symbols = [transducer.symbols(text) for text in texts]
    chunk_offsets = lengths_to_offsets(
        np.array([len(text) // chunk_chars + 1 for text in symbols])
    )
    chunks = np.full(chunk_offsets[-1] * chunk_chars, END_OF_TEXT, np.int32)
    for start, text in zip(chunk_offsets * chunk_chars, symbols):
        chunks[start : start + len(text)] = text
    is_last_chunk = np.zeros(chunk_offsets[-1], bool)
    is_last_chunk[chunk_offsets[1:] - 1] = True
    token_counts, successors = _build_state_maps(
        transducer, chunks.reshape(-1, chunk_chars), is_last_chunk
    )
    return _compose_state_maps(token_counts, successors)[chunk_offsets[:-1]]


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        token_counts += emitted
    return states, token_counts


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, is_last_chunk: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and successor index (-1 if none) of every entry in the chunks' state maps.

    A map needs only its reachable input states. Its first entry, stored at the chunk's index, is for the state
    predicted by a short warm-up. Entries are added until every output state of the previous map is covered.
    """
    n_chunks = len(chunks)
    warmup_states, _ = _run_transducer(
        transducer, np.full(n_chunks, START_STATE), chunks[:, -WARMUP_CHARS:]
    )
    pending_keys = np.roll(warmup_states, 1) * n_chunks + np.arange(n_chunks)
    entry_keys = token_counts = successor_keys = np.empty(0, np.int64)
    while len(pending_keys):
        states, chunk_indices = np.divmod(pending_keys, n_chunks)
        states, emitted = _run_transducer(transducer, states, chunks[chunk_indices])
        next_keys = np.where(
            is_last_chunk[chunk_indices], -1, states * n_chunks + chunk_indices + 1
        )
        entry_keys = np.append(entry_keys, pending_keys)
        token_counts = np.append(token_counts, emitted)
        successor_keys = np.append(successor_keys, next_keys)
        pending_keys = np.setdiff1d(next_keys[next_keys >= 0], entry_keys)
    order = np.argsort(entry_keys)
    return token_counts, np.where(
        successor_keys < 0,
        -1,
        order[np.searchsorted(entry_keys[order], successor_keys)],
    )


def _compose_state_maps(token_counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sum token counts from each entry to the end of its text by pointer jumping, doubling the span at each step."""
    while len(active := np.flatnonzero(successors >= 0)):
        token_counts[active] += token_counts[successors[active]]
        successors[active] = successors[successors[active]]
    return token_counts
