"""Token counting with a fast path for pre-tokens that encode to a single token.

Most pre-tokens in natural text are a single token. That set is precomputed before the job by
running BPE on every vocabulary string, since not all of them merge into one token. Tasks then
count those pre-tokens with a lookup and run the BPE merges only for the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelward.llm.arrays import (
    MemoizedColumnFunc,
    list_offsets,
    row_sums,
    struct_column,
)
from reelward.llm.batches import (
    apply_arrow_udf_with_setup,
    sanitize_text,
    expand_struct,
)
from reelward.llm.word_tokens import (
    SLICE_BYTES,
    WordTokenizer,
    read_tokenizer_definition,
)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each full ``text`` as ``tokenizers`` does, adding no special tokens.

    Adds ``n_tokens`` and ``n_whole_tokens`` (those counted by the fast path), replacing any
    existing columns with those names. Null text is treated as empty, and a special token literal in
    the text counts as one token. Each row is counted independently of its other columns.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    whole_tokens = find_whole_tokens(WordTokenizer(definition))
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (definition, whole_tokens)
    )
    counts = apply_arrow_udf_with_setup(
        lambda: _make_token_counter(*broadcast.value),
        "n_tokens long, n_whole_tokens long",
        sanitize_text(),
        slice_bytes=SLICE_BYTES,
    )
    return expand_struct(documents, counts)


def find_whole_tokens(tokenizer: WordTokenizer) -> pa.Array:
    """Return the vocabulary strings that, as pre-tokens, merge into exactly one token."""
    candidates = pa.array(tokenizer.word_ends(), pa.string())
    return candidates.filter(
        pc.equal(pc.list_value_length(tokenizer.merge(candidates)), 1)
    )


def _make_token_counter(
    definition: str, whole_tokens: pa.Array
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = WordTokenizer(definition)
    merged_length = MemoizedColumnFunc(
        lambda pre_tokens: pc.list_value_length(tokenizer.merge(pre_tokens))
    )

    def count(texts: pa.Array) -> pa.Array:
        text_runs, run_pre_tokens, pre_tokens = tokenizer.pre_tokenize(texts)
        is_whole = pc.is_in(pre_tokens, whole_tokens).to_numpy(zero_copy_only=False)
        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[~is_whole] = merged_length(pre_tokens.filter(~is_whole)).to_numpy()
        return struct_column(
            n_tokens=_sum_at_indices(
                text_runs, _sum_at_indices(run_pre_tokens, lengths)
            ),
            n_whole_tokens=_sum_at_indices(
                text_runs, _sum_at_indices(run_pre_tokens, is_whole)
            ),
        )

    return count


def _sum_at_indices(index_lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """For each list of indices, return the sum of ``values`` at those indices."""
    return row_sums(list_offsets(index_lists), values[index_lists.flatten().to_numpy()])
