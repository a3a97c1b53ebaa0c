"""Cache word encodings for tokenizers that encode each word independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20


class WordCache:
    """Cache of the row that `encode` returns for each word. Once full, it stops adding words and never evicts."""

    def __init__(self, encode: Callable[[pa.Array], pa.RecordBatch]):
        self.encode = encode
        self.words = pa.array([], pa.string())
        self.rows = encode(self.words)

    def rows_for(self, words: pa.Array) -> pa.RecordBatch:
        """Return one encoded row per word, in input order."""
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(dict_indices >= 0)
        row_indices = np.full(len(dict_encoded.dictionary), -1)
        row_indices[dict_indices[cache_hits]] = cache_hits

        is_new = row_indices < 0
        new_words = dict_encoded.dictionary.filter(is_new)
        row_indices[is_new] = len(self.words) + np.arange(len(new_words))
        rows = pa.concat_batches([self.rows, self.encode(new_words)])
        if rows.nbytes + self.words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self.words, self.rows = pa.concat_arrays([self.words, new_words]), rows
        return rows.take(row_indices[dict_encoded.indices.to_numpy()])
